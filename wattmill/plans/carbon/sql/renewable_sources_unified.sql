-- uses: valid_solar_parks, valid_wind_parks, valid_hydro_plants
SELECT * FROM (
    SELECT 'solar' AS source_kind, park_id AS plant_id, report_date, production_kwh,
           park_state AS plant_state
    FROM valid_solar_parks
    UNION
    SELECT 'wind', park_code, report_date, 1000 * production_mwh, run_state FROM valid_wind_parks
    UNION
    SELECT 'hydro', plant_id, try_strptime(date_text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE,
           production_kwh, alert_code
    FROM valid_hydro_plants WHERE regexp_full_match(date_text, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d')
)
WHERE plant_id IS NOT NULL AND year(report_date) > 0
