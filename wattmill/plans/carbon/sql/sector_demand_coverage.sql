-- uses: valid_sector_consumption, carbon_emissions_detail
WITH demand AS (
    SELECT try_strptime(date_text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS report_date,
           sum(consumption_kwh) AS consumption_kwh, sum(site_count)::BIGINT AS site_count
    FROM valid_sector_consumption
    WHERE regexp_full_match(date_text, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d') GROUP BY ALL
), supply AS (
    SELECT report_date, sum(production_kwh) AS production_kwh
    FROM carbon_emissions_detail GROUP BY ALL
)
SELECT *, production_kwh / nullif(consumption_kwh, 0) AS coverage_ratio
FROM demand LEFT JOIN supply USING (report_date)
WHERE year(report_date) > 0
