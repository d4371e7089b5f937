-- uses: site_hourly_enriched, gold_curtailment
SELECT site_id, date_trunc('week', hour_start)::DATE AS week_start, count(*) AS hour_count,
       count(*) FILTER (is_anomaly) AS anomaly_count, sum(hours.avg_mw) AS total_mwh,
       max(max_mw) AS peak_mw, avg(hours.baseline_7d_mw) AS avg_baseline_mw,
       coalesce(sum(potential_gain_eur), 0) AS curtailment_gain_eur
FROM site_hourly_enriched AS hours LEFT JOIN gold_curtailment USING (site_id, hour_start)
GROUP BY site_id, week_start
