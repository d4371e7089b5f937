-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS sensor_id,
       fields[2] AS district,
       fields[3] AS sensor_type,
       try_cast(fields[4] AS DATE) AS install_date,
       fields[5] AS sensor_state,
       try_cast(fields[6] AS TIMESTAMP) AS updated_at,
       try_cast(fields[7] AS DOUBLE) AS latitude,
       try_cast(fields[8] AS DOUBLE) AS longitude
FROM checked_lines
WHERE feed = 'sensors' AND verdict = 'valid' AND sensor_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY sensor_id)
