-- uses: site_hourly_baseline
SELECT site_id, in_maintenance, count(*) AS hour_count, sum(avg_mw) AS total_mwh,
       avg(avg_mw) AS mean_mw, avg(baseline_7d_mw) AS avg_baseline_mw,
       100 * (mean_mw - avg_baseline_mw) / nullif(avg_baseline_mw, 0) AS deviation_pct,
       (avg_baseline_mw - mean_mw) * hour_count AS estimated_loss_mwh
FROM site_hourly_baseline
GROUP BY site_id, in_maintenance
