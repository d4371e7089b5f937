-- uses: valid_energy_needs, valid_wind_production, valid_solar_production
SELECT report_date, coalesce(need, 0) AS need_kwh, coalesce(wind, 0) AS wind_kwh,
       coalesce(solar, 0) AS solar_kwh,
       100 * (wind_kwh + solar_kwh) / nullif(need_kwh, 0) AS autonomy_pct,
       need_kwh - wind_kwh - solar_kwh AS deficit_kwh
FROM (SELECT read_at::DATE AS report_date, sum(consumption_kwh) AS need
      FROM valid_energy_needs GROUP BY ALL)
FULL JOIN (SELECT read_at::DATE AS report_date, sum(production_kwh) AS wind
           FROM valid_wind_production GROUP BY ALL) USING (report_date)
FULL JOIN (SELECT report_date, sum(production_kwh) AS solar
           FROM valid_solar_production GROUP BY ALL) USING (report_date)
WHERE report_date IS NOT NULL
