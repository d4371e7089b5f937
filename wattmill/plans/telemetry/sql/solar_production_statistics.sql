-- uses: measured_events
SELECT group_kind, group_name, count(*) AS event_count, sum(power_kw) AS total_power_kw,
       avg(power_kw) AS avg_power_kw, min(power_kw) AS min_power_kw, max(power_kw) AS max_power_kw,
       avg(efficiency_pct) AS avg_efficiency_pct, avg(panel_temp_c) AS avg_panel_temp_c,
       count(*) FILTER (anomaly <> 'None') AS anomaly_count
FROM (SELECT 'inverter' AS group_kind, device_id AS group_name, * FROM measured_events
      UNION ALL
      SELECT 'zone', zone_name, * FROM measured_events)
WHERE device_kind = 'solar'
GROUP BY ALL
