-- uses: measured_events
SELECT *, (SELECT max(ingested_at) FROM device_events) - event_time AS age
FROM measured_events
