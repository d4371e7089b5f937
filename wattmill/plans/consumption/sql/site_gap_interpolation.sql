-- uses: raw_readings
WITH instants AS (
    SELECT site_id, reading_time,
           avg(DISTINCT consumption_mw) FILTER (consumption_mw >= 0 AND consumption_mw < 10) AS seen
    FROM raw_readings WHERE site_id IS NOT NULL AND reading_time IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, reading_time,
       coalesce(seen, CASE WHEN lead(reading_time) OVER series
                                <= lag(reading_time) OVER series + INTERVAL 1 HOUR
                           THEN (lag(seen) OVER series + lead(seen) OVER series) / 2 END)
           AS consumption_mw,
       seen IS NULL AND consumption_mw IS NOT NULL AS interpolated
FROM instants
WINDOW series AS (PARTITION BY site_id ORDER BY reading_time)
