-- uses: meter_deviation_profiles
WITH last_visits AS (
    SELECT meter_id, intervention_date AS last_intervention, outcome AS intervention_outcome
    FROM interventions WHERE intervention_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id ORDER BY intervention_date DESC, outcome DESC NULLS LAST) = 1
)
SELECT *, last_intervention IS NOT NULL AS already_investigated,
       CASE WHEN zero_days > 60 THEN 'ZERO_CONSUMPTION'
            WHEN avg_deviation_pct < -60 AND stddev_voltage < 3 THEN 'FRAUD_ACTIVE'
            WHEN avg_deviation_pct < -40 AND stddev_voltage < 3 THEN 'FRAUD_SUSPECTED'
            WHEN stddev_voltage > 5 THEN 'METER_FAULTY'
            WHEN stddev_consumption > 0.8 * avg_consumption_kwh THEN 'METER_ERRATIC'
            ELSE 'NORMAL' END AS rule_type
FROM meter_deviation_profiles LEFT JOIN last_visits USING (meter_id)
WHERE reading_count > 30
