-- uses: checked_lines
SELECT line_id, folder,
       try_cast(fields[1] AS TIMESTAMP) AS read_at,
       fields[2] AS zone_name,
       try_cast(fields[3] AS DOUBLE) AS consumption_kwh,
       fields[4] AS energy_type,
       try_cast(fields[5] AS DOUBLE) AS cost_eur
FROM checked_lines
WHERE feed = 'energy_needs' AND verdict = 'valid'
