-- uses: measured_events
SELECT * FROM measured_events WHERE ingested_at <= event_time + INTERVAL 10 MINUTE
