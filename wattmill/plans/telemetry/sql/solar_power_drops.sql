-- uses: measured_events
WITH steps AS (
    SELECT *, lag(power_kw) OVER series AS previous_power_kw,
           lead(power_kw) OVER series AS next_power_kw
    FROM measured_events
    WHERE device_kind = 'solar' AND irradiance > 200
    WINDOW series AS (PARTITION BY device_id ORDER BY event_time, event_id)
)
SELECT event_id, device_id, event_time, previous_power_kw, power_kw, next_power_kw,
       100 * (previous_power_kw - power_kw) / nullif(previous_power_kw, 0) AS drop_pct, anomaly
FROM steps
WHERE previous_power_kw > 0 AND round(drop_pct, 9) >= 30.05
