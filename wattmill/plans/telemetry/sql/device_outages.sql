WITH linked AS (
    SELECT device_kind, device_id, plant_name, event_time AS silent_since,
           lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time, event_id)
               AS resumed_at
    FROM device_events
)
SELECT *, epoch(coalesce(resumed_at, (SELECT max(ingested_at) FROM device_events)) - silent_since)
          / 60 AS silent_minutes
FROM linked
WHERE silent_minutes > 5
