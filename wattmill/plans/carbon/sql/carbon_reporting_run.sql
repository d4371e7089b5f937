-- uses: carbon_daily_compliance
SELECT year(report_date)::INT AS report_year, sum(production_kwh) AS production_kwh,
       sum(emissions_tonnes) AS emissions_tonnes, sum(carbon_cost_eur) AS carbon_cost_eur,
       100 * sum(if(category = 'Renouvelable', production_kwh, 0)) / nullif(sum(production_kwh), 0)
           AS renewable_share_pct,
       any_value(renewable_target_pct) AS renewable_target_pct, any_value(max_tonnes) AS max_tonnes,
       min(report_date) FILTER (ytd_tonnes > max_tonnes) AS cap_exceeded_on
FROM carbon_daily_compliance
GROUP BY report_year
