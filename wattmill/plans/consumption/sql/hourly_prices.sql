SELECT date_trunc('hour', quoted_at) AS hour_start,
       avg(if(isnan(price_eur_mwh), NULL, price_eur_mwh)) AS price_eur_mwh,
       max(if(isnan(price_eur_mwh), NULL, price_eur_mwh)) AS max_price_eur_mwh
FROM market_prices
GROUP BY hour_start
