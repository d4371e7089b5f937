-- uses: measured_events
SELECT device_kind,
       row_number() OVER (PARTITION BY device_kind ORDER BY event_time DESC, event_id DESC)::INT
           AS recency_rank,
       event_id, device_id, plant_name, event_time, ingested_at, power_kw, anomaly
FROM measured_events
QUALIFY recency_rank <= 10
