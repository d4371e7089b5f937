-- uses: gold_site_kpis, site_hourly_enriched
SELECT 'low_load_factor' AS alert_type, site_id, NULL::TIMESTAMP AS hour_start,
       load_factor_pct AS measured_value
FROM gold_site_kpis WHERE round(load_factor_pct, 9) < 30
UNION ALL
SELECT 'poor_forecast', site_id, NULL, prediction_error_pct
FROM gold_site_kpis WHERE round(prediction_error_pct, 9) > 50
UNION ALL
SELECT 'anomaly_burst', site_id, hour_start,
       count(*) FILTER (is_anomaly) OVER (
           PARTITION BY site_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING) AS anomalies
FROM site_hourly_enriched QUALIFY anomalies > 10
UNION ALL
SELECT DISTINCT 'price_peak', NULL::VARCHAR, hour_start, price_eur_mwh
FROM site_hourly_enriched WHERE round(price_eur_mwh, 9) > 300
