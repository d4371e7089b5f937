-- uses: consumption_forecast
SELECT hour_start, split_name, count(*) AS site_count, sum(avg_mw) AS actual_mw,
       sum(prediction_mw) AS predicted_mw, predicted_mw - actual_mw AS imbalance_mw,
       avg(abs(avg_mw - prediction_mw)) AS avg_site_error_mw
FROM consumption_forecast
GROUP BY hour_start, split_name
