-- uses: aged_events
SELECT device_kind, plant_name, time_bucket(INTERVAL 2 MINUTE, event_time) AS window_start,
       count(*) AS event_count, sum(power_kw) AS total_power_kw,
       sum(gas_flow_m3h) AS total_gas_flow_m3h, count(*) FILTER (anomaly <> 'None') AS anomaly_count
FROM aged_events
WHERE age < INTERVAL 1 HOUR
GROUP BY ALL
