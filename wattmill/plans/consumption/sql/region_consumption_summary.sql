-- uses: site_hourly_enriched
SELECT region_name, count(DISTINCT site_id) AS site_count, sum(avg_mw) AS total_mwh,
       count(*) FILTER (is_anomaly) AS anomaly_count,
       100 * anomaly_count / count(*) AS anomaly_rate_pct
FROM site_hourly_enriched
GROUP BY region_name
