-- uses: hourly_prices
SELECT *,
       CASE WHEN round(price_eur_mwh, 9) < 200 THEN 'PRIX_NORMAL'
            WHEN round(price_eur_mwh, 9) < 300 THEN 'PRIX_ELEVE'
            WHEN price_eur_mwh IS NOT NULL THEN 'PRIX_TRES_ELEVE' END AS price_signal,
       CASE WHEN round(max_price_eur_mwh, 9) < 200 THEN 'PRIX_NORMAL'
            WHEN round(max_price_eur_mwh, 9) < 300 THEN 'PRIX_ELEVE'
            WHEN max_price_eur_mwh IS NOT NULL THEN 'PRIX_TRES_ELEVE' END AS peak_signal
FROM hourly_prices
