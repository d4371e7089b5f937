-- uses: site_hourly_enriched
WITH complete AS (
    SELECT site_id, hour_start, avg_mw,
           [hour_of_day, day_of_week, temperature_c, wind_speed_ms, lag_1d_mw, lag_7d_mw,
            baseline_7d_mw, price_eur_mwh] AS features
    FROM site_hourly_enriched WHERE list_count(features) = 8
), split AS (
    SELECT *, if(dense_rank() OVER (ORDER BY hour_start)
                 <= 4 * count(DISTINCT hour_start) OVER () // 5, 'train', 'test') AS split_name
    FROM complete
)
SELECT site_id, hour_start, split_name, avg_mw, unnest(range(1, 9)) AS i, unnest(features) AS x
FROM split
