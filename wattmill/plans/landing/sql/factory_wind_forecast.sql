-- uses: valid_wind_production
WITH records AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('hour', read_at))
              <= 4 * count(DISTINCT date_trunc('hour', read_at)) OVER () // 5 AS in_training
    FROM valid_wind_production
    WHERE read_at IS NOT NULL AND wind_speed_ms >= 0 AND production_kwh >= 0
), curve AS (
    SELECT floor(least(wind_speed_ms, 25)) AS band, count(*) AS n, sum(production_kwh) AS kwh
    FROM records WHERE in_training GROUP BY band
), predictions AS (
    SELECT line_id, turbine_id, read_at, wind_speed_ms, production_kwh,
           coalesce(kwh / n, (SELECT sum(kwh) / sum(n) FROM curve)) AS predicted_kwh
    FROM records LEFT JOIN curve ON band = floor(least(wind_speed_ms, 25))
    WHERE NOT in_training
)
SELECT *, predicted_kwh - production_kwh AS error_kwh FROM predictions
