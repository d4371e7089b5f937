-- uses: substation_losses
WITH at_risk AS (
    SELECT losses.*, city,
           CASE WHEN risk_level = 'CRITIQUE' THEN 1 WHEN round(avg_load_pct, 9) > 90 THEN 2
                ELSE 3 END AS repair
    FROM substation_losses AS losses JOIN substations USING (substation_id)
    WHERE risk_level <> 'NORMAL'
)
SELECT substation_id, region_name, city, risk_level, avg_loss_pct, annual_loss_eur,
       ['Refection cable + inspection transformateur', 'Renforcement ou repartition charge',
        'Inspection standard'][repair] AS repair_action,
       [50 * capacity_kva::BIGINT, 30 * capacity_kva::BIGINT, 5000][repair] AS fix_cost_eur,
       CASE WHEN annual_loss_eur IS NOT NULL
            THEN rank() OVER (ORDER BY round(annual_loss_eur, 4) DESC NULLS LAST) END AS loss_rank
FROM at_risk
