-- uses: feed_layouts
WITH split AS (
    SELECT line_id, folder, feed, types,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)+') AS well_quoted,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS texts
    FROM landing_lines JOIN feed_layouts ON file_name = feed || '.csv'
    WHERE line_no <> 1 AND line_text <> ''
), blanked AS (
    SELECT *,
           list_transform(texts, lambda f, i: if(types[i] = 'd' AND f = 'NaN', NULL, f)) AS fields
    FROM split
)
SELECT line_id, folder, feed, fields,
       CASE
           WHEN NOT well_quoted OR len(fields) <> len(types) THEN 'bad_shape'
           WHEN list_bool_and(list_transform(fields, lambda f, i: f IS NULL OR coalesce(
           CASE types[i]
               WHEN 's' THEN true
               WHEN 'd' THEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               WHEN 'i' THEN regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS INT) IS NOT NULL
               WHEN 'b' THEN f IN ('True', 'False')
               WHEN 'y' THEN try_strptime(f, '%Y-%m-%d')::DATE::VARCHAR = f
               WHEN 't' THEN try_strptime(f, '%Y-%m-%d %H:%M:%S')::VARCHAR = f
           END, false))) THEN 'valid'
           ELSE 'bad_value'
       END AS verdict
FROM blanked
