-- uses: site_readings_clean, hourly_prices
WITH hours AS (
    SELECT site_id, date_trunc('hour', reading_time) AS hour_start, avg(consumption_mw) AS avg_mw,
           max(consumption_mw) AS max_mw, min(consumption_mw) AS min_mw, count(*) AS measurements
    FROM site_readings_clean GROUP BY ALL
)
SELECT * FROM hours LEFT JOIN hourly_prices USING (hour_start)
