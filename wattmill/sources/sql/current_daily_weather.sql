-- uses: checked_lines
SELECT line_id, folder,
       try_cast(fields[1] AS DATE) AS report_date,
       try_cast(fields[2] AS DOUBLE) AS temperature_c,
       try_cast(fields[3] AS DOUBLE) AS sun_hours,
       try_cast(fields[4] AS DOUBLE) AS wind_speed_ms,
       try_cast(fields[5] AS DOUBLE) AS rain_mm
FROM checked_lines
WHERE feed = 'daily_weather' AND verdict = 'valid' AND report_date IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY report_date)
