-- uses: carbon_emissions_detail
SELECT category, count(*) AS record_count, sum(production_kwh) AS production_kwh,
       sum(emissions_tonnes) AS emissions_tonnes, sum(carbon_cost_eur) AS carbon_cost_eur,
       100 * sum(production_kwh)
       / (SELECT nullif(sum(production_kwh), 0) FROM carbon_emissions_detail)
           AS production_share_pct
FROM carbon_emissions_detail
GROUP BY category
