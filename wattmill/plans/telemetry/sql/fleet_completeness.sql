-- uses: aged_events
WITH marked AS (
    SELECT *, age < INTERVAL 10 MINUTE AS recent,
           bool_or(recent) OVER (PARTITION BY plant_name, device_id) AS active
    FROM aged_events WHERE plant_name IS NOT NULL
)
SELECT plant_name, count(DISTINCT device_id) AS known_devices,
       count(DISTINCT device_id) FILTER (active) AS active_devices,
       coalesce(list_sort(list(DISTINCT device_id) FILTER (active)), []) AS active_ids,
       coalesce(list_sort(list(DISTINCT device_id) FILTER (NOT active)), []) AS silent_ids,
       coalesce(list_sort(list_distinct(list(anomaly) FILTER (recent))), []) AS anomaly_codes,
       count(*) FILTER (recent) AS message_count, max(event_time) AS last_event_time,
       100 * message_count / (20 * known_devices) AS volume_pct
FROM marked
GROUP BY plant_name
