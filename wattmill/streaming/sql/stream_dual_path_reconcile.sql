-- uses: stream_hub_ingest
SELECT device_id, count(*) AS direct_count, count(power_kw) AS transformed_count,
       transformed_count - direct_count AS count_diff, avg(power_kw) AS direct_avg_power_kw,
       avg(power_kw) FILTER (power_kw IS NOT NULL) AS transformed_avg_power_kw,
       round(transformed_avg_power_kw - direct_avg_power_kw, 2) AS power_diff_kw
FROM stream_hub_ingest
WHERE accepted AND device_kind = 'biogas'
GROUP BY device_id
