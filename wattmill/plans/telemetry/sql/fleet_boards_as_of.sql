-- uses: measured_events
WITH requests(as_of, period_minutes) AS (VALUES
    (TIMESTAMP '2025-03-18 11:00:00', 60), (TIMESTAMP '2025-03-18 12:15:00', 10),
    (TIMESTAMP '2025-03-18 12:45:00', 30)
)
SELECT as_of, period_minutes, device_kind, device_id, count(*) AS event_count,
       max(event_time) AS last_event_time, avg(power_kw) AS avg_power_kw,
       CASE device_kind
       WHEN 'solar' THEN CASE
            WHEN count(*) FILTER (anomaly = 'inverter_fault') > 0 THEN 0
            WHEN count(*) FILTER (anomaly = 'overheat') > 2 THEN 25
            WHEN count(*) FILTER (anomaly <> 'None') > 5 THEN 50
            WHEN avg(efficiency_pct) < 12 THEN 60
            WHEN 100 * avg(power_kw) / nullif(max(capacity_kw), 0) < 30 THEN 70
            WHEN 100 * avg(power_kw) / nullif(max(capacity_kw), 0) < 50 THEN 85 ELSE 100 END
       WHEN 'biogas' THEN CASE
            WHEN min(ph) < 6 OR max(h2s_ppm) > 700 THEN 0
            WHEN min(ph) < 6.5 OR max(h2s_ppm) > 500 OR min(digester_temp_c) < 33 THEN 25
            WHEN count(*) FILTER (anomaly <> 'None') > 5 THEN 50
            WHEN avg(methane_pct) < 50 OR avg(digester_temp_c) < 36 THEN 65
            WHEN avg(methane_pct) < 55 THEN 80 ELSE 100 END
       END AS health_score,
       CASE device_kind
       WHEN 'solar' THEN CASE health_score
            WHEN 0 THEN 'PANNE' WHEN 25 THEN 'CRITIQUE' WHEN 50 THEN 'DEGRADE'
            WHEN 85 THEN 'SURVEILLER' WHEN 100 THEN 'OPERATIONNEL' ELSE 'ATTENTION' END
       WHEN 'biogas' THEN CASE health_score
            WHEN 0 THEN 'CRITIQUE' WHEN 25 THEN 'DEGRADE' WHEN 50 THEN 'INSTABLE'
            WHEN 65 THEN 'SOUS-OPTIMAL' WHEN 80 THEN 'ACCEPTABLE' ELSE 'OPTIMAL' END
       ELSE CASE
            WHEN max(generator_temp_c) > 95 OR max(vibration_mm_s) > 8 THEN 'CRITIQUE'
            WHEN max(generator_temp_c) > 85 OR max(vibration_mm_s) > 6 THEN 'ATTENTION'
            ELSE 'NORMAL' END
       END AS health_status
FROM measured_events JOIN requests
  ON ingested_at <= as_of AND event_time > as_of - to_minutes(period_minutes)
WHERE device_kind IN ('wind', 'solar', 'biogas')
GROUP BY as_of, period_minutes, device_kind, device_id
