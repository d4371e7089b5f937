SELECT date_trunc('hour', observed_at) AS hour_start,
       avg(if(isnan(temperature_c), NULL, temperature_c)) AS temperature_c,
       avg(if(isnan(wind_speed_ms), NULL, wind_speed_ms)) AS wind_speed_ms
FROM weather_hours
GROUP BY hour_start
