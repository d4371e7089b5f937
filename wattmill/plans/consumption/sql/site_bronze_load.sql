WITH records AS (
    SELECT 'site_readings' AS table_name,
           [nullif(site_id, ''), nullif(time_text, ''), nullif(consumption_mw::VARCHAR, 'nan'),
            nullif(voltage_v::VARCHAR, 'nan'), nullif(frequency_hz::VARCHAR, 'nan'),
            nullif(sensor_status, '')] AS cells
    FROM site_readings
    UNION ALL
    SELECT 'market_prices', [quoted_at::VARCHAR, nullif(price_eur_mwh::VARCHAR, 'nan'),
                             volume_mwh::VARCHAR, nullif(market, '')]
    FROM market_prices
    UNION ALL
    SELECT 'maintenance_events', [nullif(site_id, ''), start_time::VARCHAR, end_time::VARCHAR,
                                  nullif(maintenance_type, ''), impact_pct::VARCHAR]
    FROM maintenance_events
    UNION ALL
    SELECT 'weather_hours',
           [observed_at::VARCHAR, nullif(temperature_c::VARCHAR, 'nan'),
            nullif(humidity_pct::VARCHAR, 'nan'), nullif(wind_speed_ms::VARCHAR, 'nan'),
            nullif(cloud_cover_pct::VARCHAR, 'nan')]
    FROM weather_hours
    UNION ALL
    SELECT 'sites',
           [nullif(site_id, ''), nullif(site_type, ''), nullif(capacity_mw::VARCHAR, 'nan'),
            flexible::VARCHAR, nullif(baseline_mw::VARCHAR, 'nan'),
            nullif(curtailment_price_eur_mwh::VARCHAR, 'nan'), nullif(region_name, '')]
    FROM sites
), sources AS (
    SELECT unnest(['site_readings', 'market_prices', 'maintenance_events', 'weather_hours',
                   'sites']) AS table_name
)
SELECT table_name, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM sources LEFT JOIN records USING (table_name)
GROUP BY table_name
