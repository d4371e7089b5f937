-- uses: forecast_feature_values
-- The penalised normal equations, solved by Gauss-Jordan elimination with one pivot per step.
WITH RECURSIVE training AS (
    SELECT * FROM forecast_feature_values WHERE split_name = 'train'
), features AS (
    SELECT i, avg(x) AS mean, avg(avg_mw) AS target_mean, stddev_pop(avg_mw) AS target_deviation,
           covar_pop(x, avg_mw) AS with_target,
           coalesce(stddev_samp(x) >= 0.000001 AND target_deviation > 0, false) AS used
    FROM training GROUP BY i
), covariances AS (
    SELECT a.i, b.i AS j, covar_pop(a.x, b.x) AS covariance
    FROM training AS a JOIN training AS b USING (site_id, hour_start) GROUP BY ALL
), equations AS (
    SELECT i, list(CASE WHEN NOT used THEN (i = j)::DOUBLE
                        WHEN i = j THEN covariance * (1 + 0.01 / target_deviation)
                        ELSE covariance END ORDER BY j) || [if(used, with_target, 0)] AS equation
    FROM covariances JOIN features USING (i) GROUP BY i, used, with_target
), elimination(k, m) AS (
    SELECT 1, list(equation ORDER BY i) FROM equations
    UNION ALL
    SELECT k + 1, list_transform(m, lambda r, i: list_transform(r, lambda v, j:
               if(i = k, v / m[k][k], v - r[k] * m[k][j] / m[k][k])))
    FROM elimination WHERE k <= 8
), weights AS (
    SELECT unnest(range(1, 9)) AS i, unnest(list_transform(m, lambda r: r[9])) AS weight,
           unnest(['hour_of_day', 'day_of_week', 'temperature_c', 'wind_speed_ms', 'lag_1d_mw',
                   'lag_7d_mw', 'baseline_7d_mw', 'price_eur_mwh']) AS term
    FROM elimination WHERE k = 9
)
SELECT term, coalesce(weight, 0) AS coefficient FROM weights
UNION ALL
SELECT 'intercept', max(target_mean) - sum(weight * mean) FROM weights JOIN features USING (i)
