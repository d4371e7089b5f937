-- uses: checked_lines
SELECT line_id, folder,
       try_cast(fields[1] AS DATE) AS report_date,
       fields[2] AS park_id,
       fields[3] AS park_type,
       try_cast(fields[4] AS DOUBLE) AS production_kwh,
       try_cast(fields[5] AS DOUBLE) AS irradiation_kwh_m2,
       try_cast(fields[6] AS DOUBLE) AS temperature_c,
       fields[7] AS park_state
FROM checked_lines
WHERE feed = 'solar_parks' AND verdict = 'valid'
