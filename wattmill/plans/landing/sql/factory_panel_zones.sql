-- uses: valid_solar_production
SELECT zone_name, count(DISTINCT panel_id) AS panel_count, count(*) AS report_count,
       sum(production_kwh) AS total_kwh, avg(yield_pct) AS avg_yield_pct
FROM valid_solar_production
GROUP BY zone_name
