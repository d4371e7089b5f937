-- uses: valid_sensor_readings, current_sensors
SELECT readings.* EXCLUDE (folder), district, sensor_type
FROM valid_sensor_readings AS readings JOIN current_sensors USING (sensor_id)
WHERE sensor_state = 'Actif'
