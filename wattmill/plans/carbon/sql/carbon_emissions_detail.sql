-- uses: valid_source_production, current_emission_factors, current_carbon_prices, current_daily_weather
WITH reports AS (
    SELECT line_id, report_date, plant_id, energy_source, production_kwh
    FROM valid_source_production WHERE production_kwh <> -999
    QUALIFY row_number() OVER (PARTITION BY report_date, plant_id, energy_source, production_kwh,
                               capacity_kwh, cost_eur ORDER BY line_id) = 1
)
SELECT reports.*, category, kg_co2_per_kwh, eur_per_tonne, temperature_c, sun_hours, wind_speed_ms,
       production_kwh * kg_co2_per_kwh AS emissions_kg, emissions_kg / 1000 AS emissions_tonnes,
       emissions_tonnes * eur_per_tonne AS carbon_cost_eur
FROM reports
LEFT JOIN current_emission_factors USING (energy_source)
LEFT JOIN current_carbon_prices USING (report_date)
LEFT JOIN current_daily_weather USING (report_date)
