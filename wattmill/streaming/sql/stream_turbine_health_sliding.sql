-- uses: measured_events
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(5 * unnest(range(6)))
                  AS window_start
    FROM measured_events WHERE device_kind = 'wind'
)
SELECT device_id, window_start, count(*) AS event_count, max(generator_temp_c) AS max_temp_c,
       max(vibration_mm_s) AS max_vibration, avg(power_kw) AS avg_power_kw,
       CASE WHEN max_temp_c > 95 OR max_vibration > 8 THEN 'CRITIQUE'
            WHEN max_temp_c > 85 OR max_vibration > 6 THEN 'ATTENTION'
            ELSE 'NORMAL' END AS health_status
FROM windowed
GROUP BY device_id, window_start
