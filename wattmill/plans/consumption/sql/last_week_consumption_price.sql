-- uses: site_hourly_prices
WITH site_days AS (
    SELECT site_id, hour_start::DATE AS report_date, sum(avg_mw) AS mwh, avg(price_eur_mwh) AS price
    FROM site_hourly_prices GROUP BY ALL
)
SELECT report_date, sum(mwh) AS total_mwh, avg(price) AS avg_price_eur_mwh, count(*) AS site_count
FROM site_days
WHERE report_date >= (SELECT max(report_date) - 7 FROM site_days)
GROUP BY report_date
