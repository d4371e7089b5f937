-- uses: site_readings_clean
WITH dates AS (
    SELECT unnest(generate_series(make_date(year(min(reading_time)), 1, 1),
                                  make_date(year(max(reading_time)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS d
    FROM site_readings_clean
)
SELECT d AS calendar_date, year(d)::INT AS calendar_year, month(d)::INT AS month_number,
       strftime(d, '%b') AS month_name, 'Q' || quarter(d) AS quarter_name,
       strftime(d, '%a') AS weekday_name,
       count(*) FILTER (dayofweek(d) = 0 OR dayofyear(d) = 1)
           OVER (PARTITION BY year(d) ORDER BY d)::INT AS week_number,
       week(d)::INT AS iso_week, isodow(d) >= 6 AS is_weekend, count(DISTINCT site_id) AS site_count
FROM dates LEFT JOIN site_readings_clean ON reading_time::DATE = d
GROUP BY d
