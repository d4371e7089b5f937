-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS date_text,
       fields[2] AS sector,
       try_cast(fields[3] AS DOUBLE) AS consumption_kwh,
       try_cast(fields[4] AS INT) AS site_count
FROM checked_lines
WHERE feed = 'sector_consumption' AND verdict = 'valid'
