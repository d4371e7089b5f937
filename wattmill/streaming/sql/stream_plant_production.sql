-- uses: measured_events
SELECT device_kind, plant_name, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       count(*) AS event_count, sum(power_kw) AS total_power_kw, avg(irradiance) AS avg_irradiance,
       avg(methane_pct) AS avg_methane_pct, avg(ph) AS avg_ph,
       count(*) FILTER (anomaly <> 'None') AS anomaly_count
FROM measured_events
GROUP BY ALL
