-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS device_id,
       try_cast(fields[2] AS TIMESTAMP) AS alert_time,
       fields[3] AS alert_type,
       fields[4] AS resolution
FROM checked_lines
WHERE feed = 'alert_history' AND verdict = 'valid'
