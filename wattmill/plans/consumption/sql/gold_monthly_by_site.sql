-- uses: gold_daily_by_site
SELECT site_id, year(report_date)::INT AS report_year, month(report_date)::INT AS report_month,
       site_type, sum(total_mwh) AS total_mwh,
       avg(100 * avg_mw / nullif(capacity_mw, 0)) AS avg_load_factor_pct,
       avg(avg_price_eur_mwh) AS avg_price_eur_mwh, sum(anomaly_count)::BIGINT AS anomaly_count
FROM gold_daily_by_site
GROUP BY ALL
