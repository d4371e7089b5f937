-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS device_id,
       try_cast(fields[2] AS INT) AS nominal_kw,
       try_cast(fields[3] AS INT) AS volume_m3,
       try_cast(fields[4] AS DATE) AS install_date
FROM checked_lines
WHERE feed = 'device_specs' AND verdict = 'valid' AND device_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY device_id)
