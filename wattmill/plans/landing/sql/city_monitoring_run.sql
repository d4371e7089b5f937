-- uses: sensor_network_kpis, sensor_threshold_breaches, valid_incidents, current_sensors
WITH last_records AS (
    SELECT * FROM valid_incidents WHERE incident_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY incident_id)
)
SELECT 'critical_incident' AS alert_type, incident_id AS subject, district,
       raised_at AS alert_time, minutes_to_fix AS measured_value
FROM last_records LEFT JOIN current_sensors USING (sensor_id) WHERE severity = 'Critique'
UNION ALL
SELECT 'threshold_breach', sensor_id, district, max(read_at), count(*)
FROM sensor_threshold_breaches JOIN current_sensors USING (sensor_id) GROUP BY sensor_id, district
UNION ALL
SELECT 'inactive_sensors', 'network', NULL, NULL,
       100 * sum(sensor_count - active_sensors) / sum(sensor_count)
FROM sensor_network_kpis HAVING 10 * sum(sensor_count - active_sensors) > sum(sensor_count)
