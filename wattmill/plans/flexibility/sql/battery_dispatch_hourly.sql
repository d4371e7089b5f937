-- uses: valid_battery_readings, demand_response_hourly
WITH hours AS (
    SELECT battery_id, site_id, date_trunc('hour', read_at) AS hour_start,
           avg(soc_pct) AS avg_soc_pct, avg(power_mw) AS avg_power_mw
    FROM valid_battery_readings
    WHERE read_at IS NOT NULL AND battery_id IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL
)
SELECT hours.*, price_eur_mwh, price_signal,
       CASE WHEN round(avg_soc_pct, 9) < 20 THEN 'Charger (SOC bas)'
            WHEN round(avg_soc_pct, 9) > 90 THEN 'Décharger (SOC haut)'
            WHEN round(avg_soc_pct, 9) > 40 AND price_signal = 'PRIX_TRES_ELEVE'
                THEN 'Décharger (prix élevé)'
            WHEN round(avg_soc_pct, 9) < 80 AND price_signal = 'PRIX_NORMAL'
                THEN 'Charger (prix bas)'
            ELSE 'Aucune action' END AS battery_action,
       if(battery_action LIKE 'Décharger%', avg_power_mw * price_eur_mwh, 0) AS discharge_gain_eur
FROM hours LEFT JOIN demand_response_hourly USING (site_id, hour_start)
