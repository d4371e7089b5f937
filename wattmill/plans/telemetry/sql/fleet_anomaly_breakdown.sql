-- uses: aged_events
SELECT device_kind, anomaly, count(*) AS event_count, count(DISTINCT device_id) AS device_count,
       max(event_time) AS last_event_time
FROM aged_events
WHERE anomaly <> 'None' AND age < INTERVAL 1 HOUR
GROUP BY ALL
