-- uses: demand_response_hourly, battery_dispatch_hourly
SELECT 'curtailment' AS lever, price_signal AS label, count(*) AS period_count,
       NULL::DOUBLE AS avg_soc_pct, sum(potential_gain_eur) AS total_gain_eur
FROM demand_response_hourly WHERE recommended_action <> 'Aucune action'
GROUP BY price_signal
UNION ALL
SELECT 'battery', battery_action, count(*), avg(avg_soc_pct), sum(discharge_gain_eur)
FROM battery_dispatch_hourly
GROUP BY battery_action
