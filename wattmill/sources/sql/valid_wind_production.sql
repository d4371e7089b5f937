-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS turbine_id,
       try_cast(fields[2] AS TIMESTAMP) AS read_at,
       try_cast(fields[3] AS DOUBLE) AS wind_speed_ms,
       try_cast(fields[4] AS DOUBLE) AS production_kwh,
       fields[5] AS turbine_state
FROM checked_lines
WHERE feed = 'wind_production' AND verdict = 'valid'
