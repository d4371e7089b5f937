-- uses: aged_events
WITH inverters AS (
    SELECT device_id, max(zone_name) AS zone_name, max(capacity_kw) AS capacity_kw,
           avg(power_kw) AS avg_power_kw, avg(efficiency_pct) AS avg_efficiency_pct,
           max(panel_temp_c) AS max_panel_temp_c,
           100 * avg(power_kw) / nullif(max(capacity_kw), 0) AS capacity_factor_pct,
           count(*) FILTER (anomaly <> 'None') AS anomaly_count,
           count(*) FILTER (anomaly = 'inverter_fault') AS fault_count,
           count(*) FILTER (anomaly = 'overheat') AS overheat_count,
           count(*) FILTER (anomaly = 'dust_buildup') AS dust_count
    FROM aged_events
    WHERE device_kind = 'solar' AND age < INTERVAL 30 MINUTE
    GROUP BY device_id
)
SELECT *,
       CASE WHEN fault_count > 0 THEN 0 WHEN overheat_count > 2 THEN 25
            WHEN anomaly_count > 5 THEN 50 WHEN avg_efficiency_pct < 12 THEN 60
            WHEN capacity_factor_pct < 30 THEN 70 WHEN capacity_factor_pct < 50 THEN 85
            ELSE 100 END AS health_score,
       CASE health_score WHEN 0 THEN 'PANNE' WHEN 25 THEN 'CRITIQUE' WHEN 50 THEN 'DEGRADE'
            WHEN 85 THEN 'SURVEILLER' WHEN 100 THEN 'OPERATIONNEL'
            ELSE 'ATTENTION' END AS health_status
FROM inverters
