-- uses: site_hourly_enriched
SELECT site_id, hour_start,
       row_number() OVER (ORDER BY round(abs(z_score), 9) DESC, hour_start, site_id)::INT
           AS severity_rank,
       site_type, avg_mw, baseline_7d_mw, z_score, temperature_c, price_eur_mwh,
       CASE WHEN in_maintenance THEN 'Maintenance en cours' WHEN is_weekend THEN 'Weekend'
            WHEN avg_mw > 2 * baseline_7d_mw THEN 'Surconsommation +100%'
            WHEN avg_mw < 0.5 * baseline_7d_mw THEN 'Sous-consommation -50%'
            ELSE 'À investiguer' END AS anomaly_context
FROM site_hourly_enriched
WHERE is_anomaly
QUALIFY severity_rank <= 20
