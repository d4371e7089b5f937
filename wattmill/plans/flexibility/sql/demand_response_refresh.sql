-- uses: demand_response_hourly
SELECT site_id, hour_start, avg_mw, measurements, price_signal, consumption_flag,
       recommended_action, potential_gain_eur
FROM demand_response_hourly
WHERE price_signal <> 'PRIX_NORMAL' OR consumption_flag <> 'Normal'
