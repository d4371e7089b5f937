-- uses: site_hourly_prices, site_register
SELECT hour_start::DATE AS report_date, site_type, sum(avg_mw) AS total_mwh, avg(avg_mw) AS avg_mw,
       sum(capacity_mw) AS capacity_mwh,
       100 * total_mwh / nullif(capacity_mwh, 0) AS load_factor_pct,
       avg(price_eur_mwh) AS avg_price_eur_mwh, count(DISTINCT site_id) AS site_count
FROM site_hourly_prices LEFT JOIN site_register USING (site_id)
GROUP BY report_date, site_type
