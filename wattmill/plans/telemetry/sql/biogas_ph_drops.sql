-- uses: measured_events
SELECT event_id, device_id, event_time,
       lag(ph) OVER (PARTITION BY device_id ORDER BY event_time, event_id) AS previous_ph, ph,
       round(previous_ph - ph, 3) AS ph_drop, gas_flow_m3h, anomaly
FROM measured_events
WHERE device_kind = 'biogas'
QUALIFY previous_ph > 0 AND ph_drop > 0.3
