-- uses: feed_layouts, checked_lines
WITH files AS (
    SELECT feed, count(DISTINCT folder) AS file_count
    FROM landing_lines JOIN feed_layouts ON file_name = feed || '.csv' GROUP BY feed
)
SELECT feed, file_count, count(*) FILTER (verdict = 'valid') AS valid_rows,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape_rows,
       count(*) FILTER (verdict = 'bad_value') AS bad_value_rows,
       sum(if(verdict = 'valid', len(fields) - list_count(fields), 0))::BIGINT AS null_cells
FROM files LEFT JOIN checked_lines USING (feed)
GROUP BY ALL
