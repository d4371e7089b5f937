-- uses: scored_hours
SELECT site_id, count(*) AS prediction_count, avg(avg_mw) AS avg_actual_mw,
       avg(prediction_mw) AS avg_predicted_mw, avg(error_mw) AS mae_mw,
       stddev_samp(error_mw) AS error_stddev_mw,
       100 * mae_mw / nullif(avg_actual_mw, 0) AS mape_pct,
       CASE WHEN mape_pct < 10 THEN 'Excellent' WHEN mape_pct < 20 THEN 'Bon'
            ELSE 'À améliorer' END AS quality
FROM scored_hours
WHERE prediction_mw IS NOT NULL
GROUP BY site_id
