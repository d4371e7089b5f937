-- uses: forecast_feature_values
WITH scales AS (
    SELECT i, avg(x) AS mean, stddev_samp(x) AS deviation
    FROM forecast_feature_values WHERE split_name = 'train' GROUP BY i
), scaled AS (
    SELECT site_id, hour_start, split_name, avg_mw,
           list(if(deviation >= 0.000001, (x - mean) / deviation, 0) ORDER BY i) AS z
    FROM forecast_feature_values LEFT JOIN scales USING (i) GROUP BY ALL
)
SELECT * EXCLUDE (z), z[1] AS z_hour, z[2] AS z_weekday, z[3] AS z_temperature, z[4] AS z_wind,
       z[5] AS z_lag_1d, z[6] AS z_lag_7d, z[7] AS z_baseline, z[8] AS z_price
FROM scaled
