-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS incident_id,
       fields[2] AS sensor_id,
       try_cast(fields[3] AS TIMESTAMP) AS raised_at,
       fields[4] AS incident_type,
       fields[5] AS severity,
       try_cast(fields[6] AS BOOLEAN) AS resolved,
       try_cast(fields[7] AS DOUBLE) AS minutes_to_fix,
       fields[8] AS description
FROM checked_lines
WHERE feed = 'incidents' AND verdict = 'valid'
