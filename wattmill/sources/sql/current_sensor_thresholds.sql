-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS sensor_type,
       try_cast(fields[2] AS DOUBLE) AS max_consumption_kwh,
       try_cast(fields[3] AS INT) AS min_voltage_v,
       try_cast(fields[4] AS INT) AS max_voltage_v
FROM checked_lines
WHERE feed = 'sensor_thresholds' AND verdict = 'valid' AND sensor_type IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY sensor_type)
