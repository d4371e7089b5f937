-- uses: gold_curtailment
SELECT hour(hour_start)::INT AS hour_of_day,
       count(*) FILTER (dayname(hour_start) = 'Sunday') AS sunday,
       count(*) FILTER (dayname(hour_start) = 'Monday') AS monday,
       count(*) FILTER (dayname(hour_start) = 'Tuesday') AS tuesday,
       count(*) FILTER (dayname(hour_start) = 'Wednesday') AS wednesday,
       count(*) FILTER (dayname(hour_start) = 'Thursday') AS thursday,
       count(*) FILTER (dayname(hour_start) = 'Friday') AS friday,
       count(*) FILTER (dayname(hour_start) = 'Saturday') AS saturday
FROM gold_curtailment
WHERE round(price_eur_mwh, 9) > 200
GROUP BY hour_of_day
