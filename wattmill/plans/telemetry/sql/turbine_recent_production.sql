-- uses: aged_events
SELECT device_id, count(*) AS event_count, avg(wind_speed_ms) AS avg_wind_ms,
       avg(power_kw) AS avg_power_kw
FROM aged_events
WHERE device_kind = 'wind' AND age < INTERVAL 10 MINUTE
GROUP BY device_id
