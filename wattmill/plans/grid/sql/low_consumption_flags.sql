-- uses: registered_curves
WITH compared AS (
    SELECT meter_id, client_type, substation_id, avg(consumption_kwh) AS avg_daily_kwh,
           avg(if(round(avg_daily_kwh, 9) > 0, avg_daily_kwh, NULL))
               OVER (PARTITION BY client_type) AS type_avg_kwh,
           100 * avg_daily_kwh / type_avg_kwh AS pct_of_normal,
           stddev_samp(voltage_avg_v) AS stddev_voltage
    FROM registered_curves WHERE client_type IS NOT NULL
    GROUP BY meter_id, client_type, substation_id
)
SELECT *, CASE WHEN round(avg_daily_kwh, 9) = 0 THEN 'ZERO_CONSUMPTION'
               WHEN round(pct_of_normal, 9) < 20 THEN 'CRITICAL_LOW'
               WHEN round(pct_of_normal, 9) < 40 THEN 'SUSPICIOUS_LOW'
               WHEN round(stddev_voltage, 9) > 5 THEN 'VOLTAGE_ANOMALY' END AS initial_flag
FROM compared
WHERE type_avg_kwh IS NOT NULL AND initial_flag IS NOT NULL
