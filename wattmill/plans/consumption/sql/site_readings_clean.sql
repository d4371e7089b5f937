-- uses: raw_readings
SELECT site_id, reading_time, consumption_mw, voltage_v, frequency_hz, sensor_status
FROM (SELECT DISTINCT * FROM raw_readings)
WHERE site_id IS NOT NULL AND reading_time IS NOT NULL
  AND consumption_mw >= 0 AND consumption_mw < 10
