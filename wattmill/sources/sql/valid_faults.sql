-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS fault_id,
       fields[2] AS asset_type,
       fields[3] AS zone_name,
       fields[4] AS severity,
       try_cast(fields[5] AS INT) AS nominal_mw,
       try_cast(fields[6] AS DOUBLE) AS lost_mw,
       try_cast(fields[7] AS DOUBLE) AS loss_pct,
       try_cast(fields[8] AS INT) AS repair_hours,
       fields[9] AS cause,
       fields[10] AS repair_state,
       try_cast(fields[11] AS INT) AS priority,
       try_cast(fields[12] AS TIMESTAMP) AS detected_at
FROM checked_lines
WHERE feed = 'faults' AND verdict = 'valid'
