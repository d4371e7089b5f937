-- uses: measured_events
SELECT event_id, device_id, event_time,
       if(digester_temp_c BETWEEN 35 AND 42, 'OK', 'HORS ZONE') AS temp_status,
       if(ph BETWEEN 6.5 AND 7.8, 'OK', 'HORS ZONE') AS ph_status,
       if(h2s_ppm < 500, 'OK', 'DANGER') AS h2s_status,
       if(methane_pct > 50, 'OK', 'PAUVRE') AS methane_status
FROM measured_events
WHERE device_kind = 'biogas'
