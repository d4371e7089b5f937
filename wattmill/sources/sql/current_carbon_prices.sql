-- uses: checked_lines
SELECT line_id, folder,
       try_cast(fields[1] AS DATE) AS report_date,
       try_cast(fields[2] AS DOUBLE) AS eur_per_tonne,
       try_cast(fields[3] AS INT) AS volume_tonnes,
       fields[4] AS market
FROM checked_lines
WHERE feed = 'carbon_prices' AND verdict = 'valid' AND report_date IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY report_date)
