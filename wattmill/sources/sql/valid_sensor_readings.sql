-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS sensor_id,
       try_cast(fields[2] AS TIMESTAMP) AS read_at,
       try_cast(fields[3] AS DOUBLE) AS consumption_kwh,
       try_cast(fields[4] AS DOUBLE) AS voltage_v,
       try_cast(fields[5] AS DOUBLE) AS frequency_hz,
       try_cast(fields[6] AS DOUBLE) AS power_factor,
       try_cast(fields[7] AS DOUBLE) AS temperature_c,
       fields[8] AS signal_quality
FROM checked_lines
WHERE feed = 'sensor_readings' AND verdict = 'valid'
