-- uses: checked_lines
SELECT line_id, folder,
       try_cast(fields[1] AS INT) AS target_year,
       try_cast(fields[2] AS INT) AS reduction_pct,
       try_cast(fields[3] AS INT) AS renewable_target_pct,
       try_cast(fields[4] AS DOUBLE) AS max_tonnes,
       fields[5] AS rule_name
FROM checked_lines
WHERE feed = 'esg_targets' AND verdict = 'valid' AND target_year IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY target_year)
