-- uses: aged_events
SELECT device_id, avg(digester_temp_c) AS avg_temp_c, min(digester_temp_c) AS min_temp_c,
       avg(ph) AS avg_ph, min(ph) AS min_ph, avg(methane_pct) AS avg_methane_pct,
       max(h2s_ppm) AS max_h2s_ppm, avg(power_kw) AS avg_power_kw,
       printf('%d (Acid:%d H2S:%d)', count(*) FILTER (anomaly <> 'None'),
              count(*) FILTER (anomaly = 'acidification'),
              count(*) FILTER (anomaly = 'h2s_spike')) AS anomaly_text,
       round(avg_ph::DECIMAL(30, 9), 2) || ' [min:' || round(min_ph::DECIMAL(30, 9), 2) || ']'
           AS ph_text,
       CASE WHEN min_ph < 6 OR max_h2s_ppm > 700 THEN 0
            WHEN min_ph < 6.5 OR max_h2s_ppm > 500 OR min_temp_c < 33 THEN 25
            WHEN count(*) FILTER (anomaly <> 'None') > 5 THEN 50
            WHEN avg_methane_pct < 50 OR avg_temp_c < 36 THEN 65
            WHEN avg_methane_pct < 55 THEN 80 ELSE 100 END AS health_score,
       CASE health_score WHEN 0 THEN 'CRITIQUE' WHEN 25 THEN 'DEGRADE' WHEN 50 THEN 'INSTABLE'
            WHEN 65 THEN 'SOUS-OPTIMAL' WHEN 80 THEN 'ACCEPTABLE'
            ELSE 'OPTIMAL' END AS health_status
FROM aged_events
WHERE device_kind = 'biogas' AND age < INTERVAL 30 MINUTE
GROUP BY device_id
