-- uses: demand_response_hourly, battery_dispatch_hourly, site_register
WITH scenarios(scenario, high, very_high, low_charge, high_charge, high_ratio) AS (VALUES
    ('standard', 200, 300, 20, 90, 1.5), ('eager', 150, 250, 30, 85, 1.3),
    ('cautious', 250, 350, 10, 95, 1.8)
), cuts AS (
    SELECT scenario, 'recommended_action' AS advice_kind, recommended_action AS usual,
           CASE WHEN flexible IS NOT TRUE OR in_maintenance THEN 'Aucune action'
                WHEN round(price_eur_mwh, 9) >= very_high THEN 'Effacement max + Décharge batteries'
                WHEN round(price_eur_mwh, 9) >= high THEN 'Effacement partiel'
                ELSE 'Aucune action' END AS label,
           if(label = 'Aucune action', 0, 0.3 * avg_mw * curtailment_price_eur_mwh) AS gain
    FROM demand_response_hourly LEFT JOIN site_register USING (site_id), scenarios
), flags AS (
    SELECT scenario, 'consumption_flag', consumption_flag,
           CASE WHEN round(ratio_vs_baseline, 9) > high_ratio THEN 'Consommation anormalement haute'
                WHEN round(ratio_vs_baseline, 9) < 0.5 THEN 'Consommation anormalement basse'
                ELSE 'Normal' END,
           NULL
    FROM demand_response_hourly, scenarios
), batteries AS (
    SELECT scenario, 'battery_action' AS advice_kind, battery_action,
           CASE WHEN round(avg_soc_pct, 9) < low_charge THEN 'Charger (SOC bas)'
                WHEN round(avg_soc_pct, 9) > high_charge THEN 'Décharger (SOC haut)'
                WHEN round(avg_soc_pct, 9) > 40 AND round(price_eur_mwh, 9) >= very_high
                    THEN 'Décharger (prix élevé)'
                WHEN round(avg_soc_pct, 9) < 80 AND round(price_eur_mwh, 9) < high
                    THEN 'Charger (prix bas)'
                ELSE 'Aucune action' END AS label,
           if(label LIKE 'Décharger%', avg_power_mw * price_eur_mwh, 0)
    FROM battery_dispatch_hourly, scenarios
)
SELECT scenario, advice_kind, label, count(*) AS period_count,
       count(*) FILTER (label <> usual) AS changed_count, sum(gain) AS total_gain_eur
FROM (FROM cuts UNION ALL FROM flags UNION ALL FROM batteries)
GROUP BY scenario, advice_kind, label
