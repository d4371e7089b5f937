-- uses: measured_events
SELECT event_id, row_number() OVER (ORDER BY power_kw, event_time, event_id)::INT AS low_rank,
       device_id, event_time, power_kw, irradiance, panel_temp_c, anomaly
FROM measured_events
WHERE device_kind = 'solar' AND irradiance > 200 AND power_kw IS NOT NULL
QUALIFY low_rank <= 5
