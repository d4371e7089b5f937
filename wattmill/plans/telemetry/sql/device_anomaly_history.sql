-- uses: measured_events
SELECT event_id, device_kind, device_id,
       row_number() OVER (PARTITION BY device_id ORDER BY event_time, event_id) AS history_position,
       count(*) OVER (PARTITION BY device_id) AS history_length,
       event_time, anomaly, power_kw, panel_temp_c,
       count(*) OVER (PARTITION BY device_kind, anomaly) AS fleet_count
FROM measured_events
WHERE anomaly <> 'None'
