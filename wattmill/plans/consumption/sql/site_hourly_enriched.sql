-- uses: site_hourly_prices, site_hourly_baseline, hourly_weather, site_register
SELECT h.site_id, h.hour_start, h.avg_mw, h.max_mw, h.price_eur_mwh, h.max_price_eur_mwh,
       is_weekend, in_maintenance, baseline_7d_mw, z_score, is_anomaly,
       hour(h.hour_start)::INT AS hour_of_day, (dayofweek(h.hour_start) + 1)::INT AS day_of_week,
       day_ago.avg_mw AS lag_1d_mw, week_ago.avg_mw AS lag_7d_mw,
       if(baseline_7d_mw > 0, h.avg_mw / baseline_7d_mw, 0) AS ratio_vs_baseline,
       temperature_c, wind_speed_ms,
       site_type, capacity_mw, flexible, curtailment_price_eur_mwh, region_name
FROM site_hourly_prices AS h
JOIN site_hourly_baseline USING (site_id, hour_start)
LEFT JOIN hourly_weather USING (hour_start)
LEFT JOIN site_register USING (site_id)
LEFT JOIN site_hourly_prices AS day_ago
    ON day_ago.site_id = h.site_id AND day_ago.hour_start = h.hour_start - INTERVAL 24 HOUR
LEFT JOIN site_hourly_prices AS week_ago
    ON week_ago.site_id = h.site_id AND week_ago.hour_start = h.hour_start - INTERVAL 168 HOUR
