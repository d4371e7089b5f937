-- uses: aged_events
SELECT device_id, date_trunc('minute', event_time) AS window_start,
       max(generator_temp_c) AS max_temp_c, max(vibration_mm_s) AS max_vibration
FROM aged_events
WHERE device_kind = 'wind' AND age < INTERVAL 1 HOUR
GROUP BY ALL
