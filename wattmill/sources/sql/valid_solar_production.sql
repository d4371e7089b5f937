-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS panel_id,
       try_cast(fields[2] AS DATE) AS report_date,
       fields[3] AS zone_name,
       try_cast(fields[4] AS DOUBLE) AS production_kwh,
       try_cast(fields[5] AS DOUBLE) AS sun_hours,
       try_cast(fields[6] AS DOUBLE) AS yield_pct
FROM checked_lines
WHERE feed = 'solar_production' AND verdict = 'valid'
