-- uses: scored_hours
SELECT count(*) AS test_rows, sqrt(avg(error_mw ** 2)) AS rmse, avg(error_mw) AS mae,
       stddev_samp(error_mw) AS error_stddev, min(error_mw) AS min_error,
       max(error_mw) AS max_error,
       1 - sum(error_mw ** 2) / nullif(count(*) * var_pop(avg_mw), 0) AS r2,
       CASE WHEN r2 > 0.7 THEN 'performant' WHEN r2 > 0.5 THEN 'acceptable'
            ELSE 'faible' END AS quality,
       sqrt(avg((avg_mw - lag_1d_mw) ** 2)) AS naive_rmse,
       100 * (naive_rmse - rmse) / nullif(naive_rmse, 0) AS improvement_pct
FROM scored_hours
WHERE split_name = 'test'
