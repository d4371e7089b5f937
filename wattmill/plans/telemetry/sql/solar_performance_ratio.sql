-- uses: measured_events
SELECT event_id, device_id, event_time, power_kw, anomaly,
       irradiance * (capacity_kw / 1000) * 0.215 AS theoretical_kw,
       if(theoretical_kw > 0, 100 * power_kw / theoretical_kw, 0) AS performance_ratio_pct
FROM measured_events
WHERE device_kind = 'solar'
