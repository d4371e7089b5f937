-- uses: measured_events
WITH digesters AS (
    SELECT DISTINCT device_id,
           (SELECT time_bucket(INTERVAL 2 MINUTE, max(ingested_at)) FROM device_events) AS newest
    FROM measured_events WHERE device_kind = 'biogas'
), grid AS (
    SELECT device_id, newest - to_minutes(2 * unnest(range(30))) AS window_start FROM digesters
), observed AS (
    SELECT device_id, time_bucket(INTERVAL 2 MINUTE, event_time) AS window_start,
           count(ph) AS readings, avg(ph) AS avg_ph
    FROM measured_events WHERE device_kind = 'biogas' GROUP BY ALL
)
SELECT device_id, window_start, coalesce(readings, 0) AS reading_count, avg_ph,
       last_value(avg_ph IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY window_start)
           AS filled_ph
FROM grid LEFT JOIN observed USING (device_id, window_start)
