-- uses: aged_events
SELECT device_id, count(*) AS event_count, max(event_time) AS last_event_time,
       avg(generator_temp_c) AS avg_temp_c, max(generator_temp_c) AS max_temp_c,
       avg(vibration_mm_s) AS avg_vibration, max(vibration_mm_s) AS max_vibration,
       avg(power_kw) AS avg_power_kw,
       CASE WHEN max_temp_c > 95 OR max_vibration > 8 THEN 'CRITIQUE'
            WHEN max_temp_c > 85 OR max_vibration > 6 THEN 'ATTENTION'
            ELSE 'NORMAL' END AS health_status
FROM aged_events
WHERE device_kind = 'wind' AND age < INTERVAL 30 MINUTE
GROUP BY device_id
