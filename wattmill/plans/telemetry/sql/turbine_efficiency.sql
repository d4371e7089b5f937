-- uses: measured_events
SELECT device_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       count(*) AS event_count, avg(wind_speed_ms) AS avg_wind_ms, avg(power_kw) AS avg_power_kw,
       1000 * avg_power_kw / avg_wind_ms ** 3 AS efficiency_ratio
FROM measured_events
WHERE device_kind = 'wind' AND wind_speed_ms BETWEEN 4 AND 20
GROUP BY device_id, window_start
