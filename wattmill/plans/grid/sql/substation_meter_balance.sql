WITH delivered AS (
    SELECT substation_id, reading_date, arg_max(delivered_kwh, reading_id) AS kwh
    FROM substation_outflows WHERE NOT isnan(delivered_kwh) GROUP BY ALL
), recorded AS (
    SELECT meter_id, reading_date, arg_max(consumption_kwh, reading_id) AS kwh
    FROM meter_readings WHERE NOT isnan(consumption_kwh) GROUP BY ALL
), metered AS (
    SELECT substation_id, count(DISTINCT meter_id) AS meters, sum(recorded.kwh) AS metered,
           count(*) FILTER (recorded.kwh IS NULL) AS missing,
           sum(usual_kwh) FILTER (recorded.kwh IS NULL) AS estimated
    FROM meters JOIN delivered USING (substation_id)
    LEFT JOIN recorded USING (meter_id, reading_date)
    LEFT JOIN (SELECT meter_id, avg(kwh) AS usual_kwh FROM recorded GROUP BY ALL) USING (meter_id)
    GROUP BY substation_id
), balance AS (
    SELECT substation_id, day_count, coalesce(meters, 0) AS meter_count,
           coalesce(missing, 0) AS missing_meter_days, delivered_kwh,
           coalesce(metered, 0) AS metered_kwh, coalesce(estimated, 0) AS estimated_kwh,
           delivered_kwh - metered_kwh - estimated_kwh AS unbilled_kwh
    FROM (SELECT substation_id, count(*) AS day_count, sum(kwh) AS delivered_kwh
          FROM delivered GROUP BY substation_id)
    LEFT JOIN metered USING (substation_id)
)
SELECT *, if(delivered_kwh > 0, 100 * unbilled_kwh / delivered_kwh, NULL) AS unbilled_pct,
       0.15 * unbilled_kwh AS unbilled_eur,
       rank() OVER (ORDER BY round(unbilled_kwh, 4) DESC) AS loss_rank
FROM balance
