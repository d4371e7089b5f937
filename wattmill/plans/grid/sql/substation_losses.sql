WITH measures AS (
    SELECT substation_id, if(isnan(COLUMNS('_kwh$|_pct$')), NULL, COLUMNS('_kwh$|_pct$'))
    FROM substation_measures
)
SELECT substation_id, region_name, capacity_kva, count(*) AS reading_count,
       avg(loss_pct) AS avg_loss_pct, max(loss_pct) AS max_loss_pct,
       avg(max_load_pct) AS avg_load_pct, max(max_load_pct) AS peak_load_pct,
       avg(voltage_deviation_pct) AS avg_voltage_deviation_pct,
       avg(energy_injected_kwh) AS avg_injected_kwh, sum(loss_kwh) AS total_loss_kwh,
       total_loss_kwh * 4 * 0.15 AS annual_loss_eur,
       CASE WHEN round(avg_loss_pct, 9) > 15 THEN 'CRITIQUE'
            WHEN round(avg_loss_pct, 9) > 10 THEN 'ELEVE'
            WHEN round(avg_load_pct, 9) > 90 THEN 'SURCHARGE' ELSE 'NORMAL' END AS risk_level
FROM measures JOIN substations USING (substation_id)
GROUP BY substation_id, region_name, capacity_kva
