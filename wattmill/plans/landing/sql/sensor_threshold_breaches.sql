-- uses: active_sensor_readings, current_sensor_thresholds
WITH comparisons AS (
    SELECT readings.line_id, unnest(['CONSUMPTION_HIGH', 'VOLTAGE_LOW', 'VOLTAGE_HIGH']) AS breach,
           sensor_id, sensor_type, read_at,
           unnest([consumption_kwh, voltage_v, voltage_v]) AS measured_value,
           unnest([max_consumption_kwh, min_voltage_v, max_voltage_v]) AS limit_value
    FROM active_sensor_readings AS readings JOIN current_sensor_thresholds USING (sensor_type)
)
SELECT * FROM comparisons
WHERE if(breach = 'VOLTAGE_LOW', measured_value < limit_value, measured_value > limit_value)
