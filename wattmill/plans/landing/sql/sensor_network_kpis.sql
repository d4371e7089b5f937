-- uses: current_sensors, valid_sensor_readings, valid_incidents
WITH items AS (
    SELECT 'sensor' AS item, sensor_id, NULL AS resolved FROM current_sensors
    UNION ALL SELECT 'reading', sensor_id, NULL FROM valid_sensor_readings
    UNION ALL SELECT 'incident', sensor_id, resolved FROM valid_incidents
)
SELECT district, count(*) FILTER (item = 'sensor') AS sensor_count,
       count(*) FILTER (item = 'sensor' AND sensor_state = 'Actif') AS active_sensors,
       100 * active_sensors / sensor_count AS coverage_pct,
       count(*) FILTER (item = 'reading') AS reading_count,
       count(*) FILTER (item = 'reading' AND sensor_state = 'Actif') AS kept_readings,
       100 * kept_readings / nullif(reading_count, 0) AS kept_pct,
       count(*) FILTER (item = 'incident') AS incident_count,
       count(*) FILTER (resolved) AS resolved_incidents,
       100 * resolved_incidents / nullif(incident_count, 0) AS resolution_pct
FROM items JOIN current_sensors USING (sensor_id)
GROUP BY district
