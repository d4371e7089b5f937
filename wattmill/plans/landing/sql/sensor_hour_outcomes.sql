-- uses: active_sensor_readings, valid_incidents
WITH hours AS (
    SELECT DISTINCT sensor_id, date_trunc('hour', read_at) AS hour_start
    FROM active_sensor_readings WHERE read_at IS NOT NULL
), split AS (
    SELECT *, if(dense_rank() OVER (ORDER BY hour_start)
                 <= 4 * count(DISTINCT hour_start) OVER () // 5, 'train', 'test') AS split_name
    FROM hours
)
SELECT sensor_id, hour_start, split_name,
       count(DISTINCT raised_at) FILTER (raised_at < hour_start + INTERVAL 1 HOUR)
           AS earlier_incidents,
       count(*) FILTER (date_trunc('hour', raised_at) = hour_start + INTERVAL 1 HOUR) > 0
           AS fails_next
FROM split LEFT JOIN valid_incidents USING (sensor_id) GROUP BY sensor_id, hour_start, split_name
