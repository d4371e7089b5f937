-- uses: aged_events
SELECT device_id, avg(digester_temp_c) AS avg_temp_c, min(ph) AS min_ph,
       max(h2s_ppm) AS max_h2s_ppm, avg(methane_pct) AS avg_methane_pct,
       CASE WHEN avg_temp_c < 35 OR avg_temp_c > 42 THEN 'ROUGE'
            WHEN avg_temp_c < 36 OR avg_temp_c > 41 THEN 'ORANGE' ELSE 'VERT' END AS temp_risk,
       CASE WHEN min_ph < 6 THEN 'ROUGE' WHEN min_ph < 6.5 THEN 'ORANGE' ELSE 'VERT' END AS ph_risk,
       CASE WHEN max_h2s_ppm > 700 THEN 'ROUGE'
            WHEN max_h2s_ppm > 500 THEN 'ORANGE' ELSE 'VERT' END AS h2s_risk,
       CASE WHEN avg_methane_pct < 45 THEN 'ROUGE'
            WHEN avg_methane_pct < 50 THEN 'ORANGE' ELSE 'VERT' END AS methane_risk,
       CASE WHEN 'ROUGE' IN (temp_risk, ph_risk, h2s_risk) THEN 'ARRET IMMEDIAT'
            WHEN 'ORANGE' IN (temp_risk, ph_risk, h2s_risk, methane_risk)
                THEN 'SURVEILLANCE RENFORCEE'
            ELSE 'FONCTIONNEMENT NORMAL' END AS global_risk
FROM aged_events
WHERE device_kind = 'biogas' AND age < INTERVAL 15 MINUTE
GROUP BY device_id
