-- uses: meters_typed_by_rule
SELECT rule_type, count(*) AS meter_count,
       count(*) FILTER (intervention_outcome IN ('anomaly_found', 'meter_replaced'))
           AS confirmed_count,
       count(*) FILTER (intervention_outcome = 'ok') AS cleared_count,
       count(last_intervention) - confirmed_count - cleared_count AS unclear_count,
       meter_count - count(last_intervention) AS unvisited_count,
       100 * confirmed_count / nullif(confirmed_count + cleared_count, 0) AS confirmed_pct
FROM meters_typed_by_rule
GROUP BY rule_type
