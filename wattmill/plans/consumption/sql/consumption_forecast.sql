-- uses: forecast_feature_values, forecast_coefficients
SELECT site_id, hour_start, split_name, avg_mw,
       sum(coefficient * x)
       + (SELECT coefficient FROM forecast_coefficients WHERE term = 'intercept') AS prediction_mw
FROM forecast_feature_values
JOIN forecast_coefficients
    ON term = ['hour_of_day', 'day_of_week', 'temperature_c', 'wind_speed_ms', 'lag_1d_mw',
               'lag_7d_mw', 'baseline_7d_mw', 'price_eur_mwh'][i]
GROUP BY site_id, hour_start, split_name, avg_mw
HAVING EXISTS (SELECT 1 FROM forecast_feature_values AS v WHERE v.split_name = 'train')
