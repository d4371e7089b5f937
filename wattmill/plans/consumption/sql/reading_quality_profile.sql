-- uses: raw_readings, site_readings_clean
WITH layered AS (
    SELECT 'bronze' AS layer, [site_id, time_text] AS key, consumption_mw FROM raw_readings
    UNION ALL
    SELECT 'silver', [site_id, reading_time::VARCHAR], consumption_mw FROM site_readings_clean
)
SELECT layer, count(key) AS total_rows, count(DISTINCT key) AS unique_keys,
       total_rows - unique_keys AS duplicates, total_rows - count(consumption_mw) AS null_values,
       count(*) FILTER (consumption_mw < 0) AS error_codes,
       count(*) FILTER (consumption_mw >= 10) AS outliers
FROM (VALUES ('bronze'), ('silver')) AS layers(layer) LEFT JOIN layered USING (layer)
GROUP BY layer
