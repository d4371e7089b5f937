-- uses: scored_hours
SELECT site_id, hour_start::DATE AS report_date, site_type, capacity_mw, sum(avg_mw) AS total_mwh,
       avg(avg_mw) AS avg_mw, max(max_mw) AS peak_mw, avg(baseline_7d_mw) AS avg_baseline_mw,
       avg(prediction_mw) AS avg_predicted_mw, avg(error_mw) AS avg_prediction_error_mw,
       avg(price_eur_mwh) AS avg_price_eur_mwh, max(max_price_eur_mwh) AS peak_price_eur_mwh,
       avg(temperature_c) AS avg_temperature_c, count(*) FILTER (is_anomaly) AS anomaly_count,
       count(*) AS hour_count
FROM scored_hours
GROUP BY ALL
