-- uses: graded_prices, demand_response_hourly
WITH loads AS (
    SELECT hour_start, sum(avg_mw) AS load_mw,
           0.3 * sum(avg_mw) FILTER (flexible AND NOT in_maintenance) AS curtailable_mw
    FROM demand_response_hourly LEFT JOIN sites USING (site_id)
    GROUP BY hour_start
)
SELECT hour_start, price_eur_mwh, max_price_eur_mwh, coalesce(load_mw, 0) AS load_mw,
       coalesce(curtailable_mw, 0) AS curtailable_mw, price_signal, peak_signal
FROM graded_prices LEFT JOIN loads USING (hour_start)
