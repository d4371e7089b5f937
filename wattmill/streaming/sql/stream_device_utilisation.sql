-- uses: measured_events, current_device_specs
SELECT device_id, nominal_kw, volume_m3, install_date, count(*) AS event_count,
       avg(power_kw) AS avg_power_kw, avg(gas_flow_m3h) AS avg_gas_flow_m3h,
       100 * avg_power_kw / nullif(nominal_kw, 0) AS utilisation_pct
FROM measured_events JOIN current_device_specs USING (device_id)
GROUP BY device_id, nominal_kw, volume_m3, install_date
