-- uses: punctual_events
SELECT 'turbine_overheat' AS rule_name, device_id AS subject,
       date_trunc('minute', event_time) AS window_start, max(generator_temp_c) AS measured_value
FROM punctual_events WHERE device_kind = 'wind'
GROUP BY ALL HAVING round(max(generator_temp_c), 9) > 95
UNION ALL
SELECT 'solar_low_power', plant_name, time_bucket(INTERVAL 2 MINUTE, event_time), sum(power_kw)
FROM punctual_events WHERE device_kind = 'solar' AND plant_name IS NOT NULL
GROUP BY ALL HAVING round(sum(power_kw), 9) < 1000
UNION ALL
SELECT 'digester_low_ph', device_id, time_bucket(INTERVAL 2 MINUTE, event_time), avg(ph)
FROM punctual_events WHERE device_kind = 'biogas'
GROUP BY ALL HAVING round(avg(ph), 9) < 6.5
