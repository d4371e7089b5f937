-- uses: checked_lines
SELECT line_id, folder,
       try_cast(fields[1] AS TIMESTAMP) AS read_at,
       fields[2] AS battery_id,
       fields[3] AS site_id,
       try_cast(fields[4] AS DOUBLE) AS soc_pct,
       try_cast(fields[5] AS DOUBLE) AS power_mw,
       try_cast(fields[6] AS DOUBLE) AS temperature_c,
       try_cast(fields[7] AS INT) AS life_cycles
FROM checked_lines
WHERE feed = 'battery_readings' AND verdict = 'valid'
