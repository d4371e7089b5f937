SELECT site_id, site_type, flexible, region_name,
       if(isnan(capacity_mw), NULL, capacity_mw) AS capacity_mw,
       if(isnan(baseline_mw), NULL, baseline_mw) AS baseline_mw,
       if(isnan(curtailment_price_eur_mwh), NULL, curtailment_price_eur_mwh)
           AS curtailment_price_eur_mwh
FROM sites
