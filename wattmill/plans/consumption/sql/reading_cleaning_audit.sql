-- uses: raw_readings
WITH fates AS (
    SELECT site_id,
           CASE WHEN row_number() OVER (PARTITION BY site_id, time_text, consumption_mw, voltage_v,
                                        frequency_hz, sensor_status) > 1 THEN 'repeat'
                WHEN consumption_mw IS NULL THEN 'missing'
                WHEN consumption_mw < 0 THEN 'code'
                WHEN consumption_mw >= 10 THEN 'outlier'
                WHEN site_id IS NULL OR reading_time IS NULL THEN 'key'
                ELSE 'clean' END AS fate
    FROM raw_readings
)
SELECT site_id, count(*) AS original_rows, count(*) FILTER (fate = 'repeat') AS repeated_rows,
       count(*) FILTER (fate = 'missing') AS missing_values,
       count(*) FILTER (fate = 'code') AS error_codes,
       count(*) FILTER (fate = 'outlier') AS outliers, count(*) FILTER (fate = 'key') AS bad_keys,
       count(*) FILTER (fate = 'clean') AS clean_rows,
       100 * (original_rows - clean_rows) / original_rows AS removed_pct
FROM fates
GROUP BY site_id
