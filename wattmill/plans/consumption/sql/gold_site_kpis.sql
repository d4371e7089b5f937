-- uses: gold_daily_by_site
SELECT site_id, days.site_type, region_name, flexible, sum(total_mwh) AS total_mwh,
       count(*) AS day_count, avg(avg_mw) AS avg_mw,
       avg(avg_prediction_error_mw) AS avg_prediction_error_mw,
       avg(avg_price_eur_mwh) AS avg_price_eur_mwh,
       100 * avg(avg_mw) / nullif(days.capacity_mw, 0) AS load_factor_pct,
       100 * sum(anomaly_count) / sum(hour_count) AS anomaly_rate_pct,
       100 * avg(avg_prediction_error_mw) / nullif(avg(avg_mw), 0) AS prediction_error_pct,
       CASE WHEN load_factor_pct IS NOT NULL
            THEN rank() OVER (ORDER BY round(load_factor_pct, 9) DESC NULLS LAST)
       END AS load_factor_rank
FROM gold_daily_by_site AS days LEFT JOIN sites USING (site_id)
GROUP BY site_id, days.site_type, days.capacity_mw, region_name, flexible
