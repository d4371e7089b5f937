-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS date_text,
       fields[2] AS plant_id,
       try_cast(fields[3] AS DOUBLE) AS production_kwh,
       try_cast(fields[4] AS DOUBLE) AS flow_m3_s,
       try_cast(fields[5] AS DOUBLE) AS level_m,
       fields[6] AS alert_code
FROM checked_lines
WHERE feed = 'hydro_plants' AND verdict = 'valid'
