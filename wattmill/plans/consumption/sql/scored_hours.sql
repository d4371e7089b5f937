-- uses: site_hourly_enriched, consumption_forecast
SELECT hours.*, split_name, prediction_mw, abs(hours.avg_mw - prediction_mw) AS error_mw
FROM site_hourly_enriched AS hours LEFT JOIN consumption_forecast USING (site_id, hour_start)
