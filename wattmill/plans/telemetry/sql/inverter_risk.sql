-- uses: solar_cockpit
SELECT device_id, avg_efficiency_pct, max_panel_temp_c, fault_count, anomaly_count,
       CASE WHEN fault_count > 0 THEN 'CRITIQUE - Panne onduleur'
            WHEN max_panel_temp_c > 75 THEN 'ELEVE - Surchauffe'
            WHEN anomaly_count > 3 THEN 'ELEVE - Anomalies frequentes'
            WHEN avg_efficiency_pct < 12 THEN 'MOYEN - Rendement faible'
            ELSE 'NORMAL' END AS risk_level
FROM solar_cockpit
