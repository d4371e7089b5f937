-- uses: current_sensors, valid_sensor_readings, valid_incidents
WITH register AS (
    SELECT sensor_id, district, count(*) OVER (PARTITION BY district) AS registered
    FROM current_sensors
), entries AS (
    SELECT sensor_id, read_at::DATE AS report_date, true AS is_reading, consumption_kwh
    FROM valid_sensor_readings
    UNION ALL BY NAME
    SELECT sensor_id, raised_at::DATE AS report_date, false AS is_reading, minutes_to_fix
    FROM valid_incidents
)
SELECT district, report_date, sum(consumption_kwh) AS consumption_kwh,
       count(DISTINCT sensor_id) FILTER (is_reading) AS reporting_sensors,
       100 * reporting_sensors / any_value(registered) AS availability_pct,
       count(*) FILTER (NOT is_reading) AS incident_count, avg(minutes_to_fix) AS avg_minutes_to_fix
FROM entries JOIN register USING (sensor_id)
WHERE report_date IS NOT NULL
GROUP BY district, report_date
