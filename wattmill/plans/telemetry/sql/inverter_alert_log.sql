-- uses: aged_events, valid_alert_history
SELECT 'history' AS origin, device_id, alert_time, alert_type, resolution,
       NULL::BIGINT AS occurrences
FROM valid_alert_history
UNION ALL
SELECT 'live', device_id, max(event_time), anomaly, 'En attente', count(*)
FROM aged_events
WHERE device_kind = 'solar' AND anomaly <> 'None' AND age < INTERVAL 1 HOUR
GROUP BY device_id, anomaly
