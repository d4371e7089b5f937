-- uses: carbon_emissions_detail, current_esg_targets
WITH daily AS (
    SELECT report_date, category, sum(production_kwh) AS production_kwh,
           sum(emissions_tonnes) AS emissions_tonnes, sum(carbon_cost_eur) AS carbon_cost_eur
    FROM carbon_emissions_detail WHERE report_date IS NOT NULL GROUP BY ALL
)
SELECT daily.*,
       if(category = 'Renouvelable',
          100 * production_kwh / nullif(sum(production_kwh) OVER (PARTITION BY report_date), 0), 0)
           AS renewable_share_pct,
       renewable_target_pct, max_tonnes,
       100 * (emissions_tonnes / nullif(max_tonnes, 0) - 1) AS gap_pct, gap_pct <= 0 AS compliant,
       sum(emissions_tonnes) OVER (PARTITION BY year(report_date) ORDER BY report_date)
           AS ytd_tonnes,
       ytd_tonnes <= max_tonnes AS ytd_compliant
FROM daily LEFT JOIN current_esg_targets ON target_year = year(report_date)
