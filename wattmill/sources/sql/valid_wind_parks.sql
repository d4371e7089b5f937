-- uses: checked_lines
SELECT line_id, folder,
       try_cast(fields[1] AS DATE) AS report_date,
       fields[2] AS park_code,
       try_cast(fields[3] AS DOUBLE) AS production_mwh,
       try_cast(fields[4] AS DOUBLE) AS wind_speed_ms,
       fields[5] AS run_state
FROM checked_lines
WHERE feed = 'wind_parks' AND verdict = 'valid'
