WITH records AS (
    SELECT 'load_curves' AS table_name, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM load_curves)
    UNION ALL SELECT 'meters', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM meters)
    UNION ALL
    SELECT 'interventions', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM interventions)
    UNION ALL
    SELECT 'substation_measures', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM substation_measures)
    UNION ALL SELECT 'substations', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM substations)
), sources AS (
    SELECT unnest(['load_curves', 'meters', 'interventions', 'substation_measures',
                   'substations']) AS table_name
)
SELECT table_name, count(cells) AS row_count, count(DISTINCT nullif(cells[1], '')) AS distinct_ids,
       coalesce(sum(len(list_filter(cells, lambda c: c IS NULL OR c IN ('', 'nan')))), 0)::BIGINT
           AS null_cells
FROM sources LEFT JOIN records USING (table_name)
GROUP BY table_name
