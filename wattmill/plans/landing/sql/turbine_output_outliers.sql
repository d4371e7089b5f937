-- uses: valid_wind_production
SELECT line_id, turbine_id, read_at, production_kwh,
       avg(production_kwh) OVER () + 3 * stddev_samp(production_kwh) OVER () AS upper_limit_kwh,
       if(production_kwh < 0, 'NEGATIVE', 'HIGH') AS reason
FROM valid_wind_production
QUALIFY production_kwh < 0 OR production_kwh > upper_limit_kwh
