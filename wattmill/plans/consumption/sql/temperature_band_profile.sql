-- uses: site_hourly_enriched
SELECT site_id,
       ['Très froid', 'Froid', 'Frais', 'Doux', 'Chaud']
           [1 + least(greatest(floor(round(temperature_c, 9) / 5), 0), 4)::INT] AS temperature_band,
       site_type, count(*) AS hour_count, avg(temperature_c) AS avg_temperature_c,
       avg(wind_speed_ms) AS avg_wind_ms, avg(avg_mw) AS mean_mw,
       mean_mw - avg(mean_mw) OVER (PARTITION BY site_id) AS delta_mw
FROM site_hourly_enriched
WHERE temperature_c IS NOT NULL
GROUP BY site_id, temperature_band, site_type
