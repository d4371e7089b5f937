-- uses: site_hourly_prices
WITH flagged AS (
    SELECT site_id, hour_start, avg_mw, isodow(hour_start) >= 6 AS is_weekend,
           EXISTS (SELECT 1 FROM maintenance_events AS works
                   WHERE works.site_id = hours.site_id
                     AND hour_start BETWEEN start_time AND end_time) AS in_maintenance
    FROM site_hourly_prices AS hours
)
SELECT *, avg(if(is_weekend OR in_maintenance, NULL, avg_mw)) OVER history AS baseline_7d_mw,
       if(stddev_samp(avg_mw) OVER history >= 0.000001,
          (avg_mw - avg(avg_mw) OVER history) / stddev_samp(avg_mw) OVER history, 0) AS z_score,
       abs(z_score) > 3 AS is_anomaly
FROM flagged
WINDOW history AS (PARTITION BY site_id ORDER BY hour_start RANGE INTERVAL 168 HOUR PRECEDING)
