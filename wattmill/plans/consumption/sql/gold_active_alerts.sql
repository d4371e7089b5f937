-- uses: scored_hours
WITH tested AS (
    SELECT *, coalesce(round(price_eur_mwh, 9) > 300, false) AS dear FROM scored_hours
)
SELECT site_id, hour_start, site_type, avg_mw, baseline_7d_mw, prediction_mw, price_eur_mwh,
       CASE WHEN is_anomaly THEN 'Consommation anormale' WHEN dear THEN 'Prix spot très élevé'
            ELSE 'Erreur prédiction élevée' END AS alert_type,
       ['CRITIQUE', 'HAUTE', 'MOYENNE'][3 - is_anomaly::INT - dear::INT] AS priority,
       3 - is_anomaly::INT - dear::INT AS priority_rank
FROM tested
WHERE is_anomaly OR dear OR round(error_mw, 9) > 1
