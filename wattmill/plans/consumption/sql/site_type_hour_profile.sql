-- uses: site_hourly_enriched
SELECT site_type, hour_of_day, is_weekend, count(*) AS hour_count, avg(avg_mw) AS mean_mw,
       stddev_samp(avg_mw) AS stddev_mw, min(avg_mw) AS lowest_mw, max(avg_mw) AS highest_mw,
       mean_mw - avg(mean_mw) OVER (PARTITION BY site_type) AS delta_mw
FROM site_hourly_enriched
GROUP BY site_type, hour_of_day, is_weekend
