-- uses: registered_curves
WITH compared AS (
    SELECT *, quantile_disc(consumption_kwh, 0.5) OVER (
        PARTITION BY client_type, month(reading_date), isodow(reading_date) >= 6) AS expected
    FROM registered_curves
)
SELECT meter_id, client_type, substation_id, avg(consumption_kwh) AS avg_consumption_kwh,
       avg(expected) AS avg_expected_kwh,
       avg(if(expected > 0, 100 * (consumption_kwh - expected) / expected, NULL))
           AS avg_deviation_pct,
       stddev_samp(consumption_kwh) AS stddev_consumption, avg(voltage_avg_v) AS avg_voltage,
       stddev_samp(voltage_avg_v) AS stddev_voltage, avg(max_power_kw) AS avg_max_power_kw,
       avg(reactive_power_kvar) AS avg_reactive_kvar, count(*) AS reading_count,
       count(*) FILTER (consumption_kwh = 0) AS zero_days
FROM compared
GROUP BY ALL
