-- uses: site_readings_clean, graded_prices, hourly_weather, site_register
WITH hours AS (
    SELECT site_id, date_trunc('hour', reading_time) AS hour_start, avg(consumption_mw) AS avg_mw,
           count(*) AS measurements
    FROM site_readings_clean WHERE sensor_status = 'OK' GROUP BY ALL
), flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM maintenance_events AS works
                      WHERE works.site_id = hours.site_id
                        AND hour_start BETWEEN start_time AND end_time) AS in_maintenance
    FROM hours
)
SELECT site_id, hour_start, avg_mw, measurements, price_eur_mwh, temperature_c, in_maintenance,
       price_signal,
       CASE if(flexible AND NOT in_maintenance, price_signal, NULL)
            WHEN 'PRIX_TRES_ELEVE' THEN 'Effacement max + Décharge batteries'
            WHEN 'PRIX_ELEVE' THEN 'Effacement partiel'
            ELSE 'Aucune action' END AS recommended_action,
       if(recommended_action = 'Aucune action', 0, 0.3 * avg_mw * curtailment_price_eur_mwh)
           AS potential_gain_eur,
       avg_mw / nullif(baseline_mw, 0) AS ratio_vs_baseline,
       CASE WHEN round(ratio_vs_baseline, 9) > 1.5 THEN 'Consommation anormalement haute'
            WHEN round(ratio_vs_baseline, 9) < 0.5 THEN 'Consommation anormalement basse'
            ELSE 'Normal' END AS consumption_flag
FROM flagged
LEFT JOIN graded_prices USING (hour_start)
LEFT JOIN hourly_weather USING (hour_start)
LEFT JOIN site_register USING (site_id)
