-- uses: measured_events
WITH inverters AS (
    SELECT plant_name, device_id, count(*) AS reading_count, avg(power_kw) AS avg_power_kw,
           avg(irradiance * (capacity_kw / 1000) * 0.215) AS theoretical_kw,
           100 * avg_power_kw / theoretical_kw AS performance_pct
    FROM measured_events
    WHERE device_kind = 'solar' AND irradiance > 200 AND capacity_kw > 0
      AND power_kw IS NOT NULL AND plant_name IS NOT NULL
    GROUP BY plant_name, device_id
), compared AS (
    SELECT *, quantile_disc(performance_pct, 0.5) OVER (PARTITION BY plant_name)
                  AS plant_performance_pct
    FROM inverters
)
SELECT * EXCLUDE (theoretical_kw),
       theoretical_kw * (plant_performance_pct - performance_pct) / 100 AS shortfall_kw,
       round(performance_pct - 0.9 * plant_performance_pct, 9) < 0 AS is_lagging
FROM compared
