-- uses: scored_hours
SELECT site_id, hour_start,
       row_number() OVER (ORDER BY error_mw DESC, hour_start, site_id)::INT AS error_rank,
       avg_mw, prediction_mw, error_mw
FROM scored_hours
WHERE split_name = 'test'
QUALIFY error_rank <= 10
