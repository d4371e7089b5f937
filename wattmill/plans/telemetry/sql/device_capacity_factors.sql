-- uses: aged_events, current_device_specs
SELECT device_id, avg(power_kw) AS avg_power_kw, nominal_kw, install_date,
       100 * avg_power_kw / nullif(nominal_kw, 0) AS capacity_factor_pct
FROM aged_events JOIN current_device_specs USING (device_id)
WHERE age < INTERVAL 1 HOUR
GROUP BY device_id, nominal_kw, install_date
