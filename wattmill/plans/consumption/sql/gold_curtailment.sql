-- uses: site_hourly_enriched
SELECT site_id, hour_start, avg_mw, baseline_7d_mw, price_eur_mwh, curtailment_price_eur_mwh,
       avg_mw / nullif(baseline_7d_mw, 0) AS ratio_vs_baseline,
       0.3 * avg_mw AS curtailment_potential_mw,
       if(round(price_eur_mwh - curtailment_price_eur_mwh, 9) > 0,
          curtailment_potential_mw * (price_eur_mwh - curtailment_price_eur_mwh), 0)
           AS potential_gain_eur,
       CASE WHEN round(price_eur_mwh, 9) > 300 THEN 'EFFACEMENT MAX'
            WHEN round(price_eur_mwh, 9) > 200 THEN 'EFFACEMENT PARTIEL'
            WHEN round(price_eur_mwh, 9) < 50 THEN 'CONSOMMER'
            ELSE 'Aucune action' END AS action_signal
FROM site_hourly_enriched
WHERE flexible AND round(avg_mw, 9) > 0.5
