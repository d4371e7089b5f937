-- uses: valid_wind_production
SELECT turbine_id, count(*) AS reading_count, avg(production_kwh) AS avg_kwh,
       stddev_samp(production_kwh) AS stddev_kwh, min(production_kwh) AS min_kwh,
       max(production_kwh) AS max_kwh, 100 * stddev_kwh / nullif(avg_kwh, 0) AS variation_pct
FROM valid_wind_production
WHERE production_kwh IS NOT NULL
GROUP BY turbine_id
