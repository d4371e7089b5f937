-- uses: current_sensors
SELECT district, sensor_state, count(*) AS sensor_count FROM current_sensors GROUP BY ALL
