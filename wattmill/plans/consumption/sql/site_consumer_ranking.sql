-- uses: site_hourly_enriched
WITH consumers AS (
    SELECT site_id, site_type, region_name, avg(avg_mw) AS avg_mw,
           avg(baseline_7d_mw) AS avg_baseline_mw, avg(ratio_vs_baseline) AS avg_ratio,
           count(*) FILTER (is_anomaly) AS anomaly_count,
           100 * anomaly_count / count(*) AS anomaly_rate_pct
    FROM site_hourly_enriched GROUP BY site_id, site_type, region_name
)
SELECT *, rank() OVER (ORDER BY round(avg_mw, 9) DESC) AS overall_rank,
       rank() OVER (PARTITION BY site_type ORDER BY round(avg_mw, 9) DESC) AS type_rank
FROM consumers
