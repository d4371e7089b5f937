-- uses: gold_daily_by_site, gold_site_kpis, gold_curtailment, gold_active_alerts
SELECT sum(total_mwh) AS total_mwh, max(peak_mw) AS peak_mw,
       sum(anomaly_count)::BIGINT AS anomaly_count, avg(avg_price_eur_mwh) AS avg_price_eur_mwh,
       max(peak_price_eur_mwh) AS peak_price_eur_mwh,
       coalesce(100 * sum(anomaly_count) / sum(hour_count), 0) AS anomaly_rate_pct,
       coalesce(100 * sum(total_mwh) / nullif(24 * sum(avg_baseline_mw), 0), 0) - 100
           AS pct_vs_baseline,
       (SELECT avg(load_factor_pct) FROM gold_site_kpis) AS avg_load_factor_pct,
       (SELECT avg(prediction_error_pct) FROM gold_site_kpis) AS avg_prediction_error_pct,
       (SELECT site_id FROM gold_site_kpis WHERE prediction_error_pct IS NOT NULL
        ORDER BY prediction_error_pct, site_id LIMIT 1) AS best_predicted_site,
       (SELECT coalesce(sum(potential_gain_eur), 0) FROM gold_curtailment) AS curtailment_gain_eur,
       (SELECT coalesce(12 * sum(potential_gain_eur), 0) FROM gold_curtailment)
           AS annual_savings_eur,
       (SELECT count(*) FROM gold_active_alerts WHERE priority = 'CRITIQUE') AS critical_alerts
FROM gold_daily_by_site
