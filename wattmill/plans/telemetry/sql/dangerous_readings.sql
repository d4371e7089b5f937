-- uses: measured_events
SELECT event_id, hazard, device_id, plant_name, event_time, measured_value, power_kw
FROM (SELECT *, 'overheat' AS hazard, generator_temp_c AS measured_value
      FROM measured_events WHERE device_kind = 'wind' AND generator_temp_c > 95
      UNION ALL
      SELECT *, 'vibration', vibration_mm_s
      FROM measured_events WHERE device_kind = 'wind' AND vibration_mm_s > 8
      UNION ALL
      SELECT *, 'h2s', h2s_ppm FROM measured_events WHERE device_kind = 'biogas' AND h2s_ppm > 500)
