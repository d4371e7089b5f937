-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS energy_source,
       try_cast(fields[2] AS DOUBLE) AS kg_co2_per_kwh,
       fields[3] AS category,
       try_cast(fields[4] AS INT) AS goal_pct
FROM checked_lines
WHERE feed = 'emission_factors' AND verdict = 'valid' AND energy_source IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY energy_source)
