-- uses: checked_lines
SELECT line_id, folder,
       try_cast(fields[1] AS DATE) AS report_date,
       fields[2] AS plant_id,
       fields[3] AS energy_source,
       try_cast(fields[4] AS DOUBLE) AS production_kwh,
       try_cast(fields[5] AS INT) AS capacity_kwh,
       try_cast(fields[6] AS DOUBLE) AS cost_eur
FROM checked_lines
WHERE feed = 'source_production' AND verdict = 'valid'
