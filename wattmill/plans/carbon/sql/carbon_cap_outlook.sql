-- uses: carbon_emissions_detail, current_esg_targets, current_carbon_prices
WITH days AS (
    SELECT report_date, sum(emissions_tonnes) AS tonnes FROM carbon_emissions_detail
    WHERE report_date IS NOT NULL AND emissions_tonnes IS NOT NULL GROUP BY report_date
), to_date AS (
    SELECT days.report_date, sum(earlier.tonnes) AS ytd_tonnes, count(*) AS day_count
    FROM days JOIN days AS earlier
      ON year(earlier.report_date) = year(days.report_date)
     AND earlier.report_date <= days.report_date
    GROUP BY days.report_date
), priced AS (
    SELECT *, (SELECT arg_max(eur_per_tonne, quotes.report_date) FROM current_carbon_prices AS quotes
               WHERE quotes.report_date <= to_date.report_date AND eur_per_tonne IS NOT NULL) AS price
    FROM to_date
)
SELECT report_date, ytd_tonnes,
       ytd_tonnes + ytd_tonnes / day_count * (make_date(year(report_date), 12, 31) - report_date)
           AS projected_tonnes,
       max_tonnes,
       if(projected_tonnes < max_tonnes, 0, projected_tonnes - max_tonnes) AS excess_tonnes,
       round(excess_tonnes, 6) > 0 AS overrun_expected, price AS eur_per_tonne,
       excess_tonnes * price AS certificate_cost_eur
FROM priced LEFT JOIN current_esg_targets ON target_year = year(report_date)
