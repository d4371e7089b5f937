-- uses: registered_curves
WITH compared AS (
    SELECT *, avg(consumption_kwh) OVER (PARTITION BY client_type, reading_date) AS usual_kwh
    FROM registered_curves
), levels AS (
    SELECT meter_id, reading_date, avg(consumption_kwh) / any_value(usual_kwh) AS level
    FROM compared WHERE round(usual_kwh, 9) > 0 AND consumption_kwh IS NOT NULL
    GROUP BY meter_id, reading_date
), splits AS (
    SELECT meter_id, reading_date AS fall_date,
           count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
           avg(level) OVER earlier AS level_before, avg(level) OVER later AS level_after
    FROM levels
    WINDOW days AS (PARTITION BY meter_id ORDER BY reading_date),
           earlier AS (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (days ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), falls AS (
    SELECT * FROM splits
    WHERE days_before >= 14 AND days_after >= 14 AND round(level_before - level_after, 9) > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY meter_id
        ORDER BY round((level_before - level_after)
                       * sqrt(days_before * days_after / (days_before + days_after)), 9) DESC,
                 fall_date)
)
SELECT *,
       if(round(level_before, 9) > 0, 100 * (level_before - level_after) / level_before, NULL)
           AS fall_pct,
       coalesce(round(fall_pct, 9) > 40, false) AS is_suspicious
FROM (SELECT meter_id FROM levels GROUP BY meter_id HAVING count(*) >= 28)
LEFT JOIN falls USING (meter_id)
