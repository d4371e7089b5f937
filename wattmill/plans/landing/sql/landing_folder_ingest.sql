WITH deliveries AS (
    SELECT folder,
           coalesce(list_sort(list(DISTINCT file_name) FILTER (file_name LIKE '%.csv')), [])
               AS files_processed,
           len(files_processed) AS file_count,
           count(DISTINCT file_name) - file_count AS skipped_files,
           count(*) FILTER (file_name LIKE '%.csv' AND line_no <> 1 AND line_text <> '')
               AS data_rows,
           count(DISTINCT file_name) FILTER (
               file_name IN ('energy_needs.csv', 'solar_production.csv', 'wind_production.csv'))
               AS present
    FROM landing_lines WHERE folder LIKE 'factory/%' GROUP BY folder
)
SELECT * EXCLUDE (present), 100 * present / 3 AS completeness_pct,
       if(present = 3, 'OK', 'INCOMPLET') AS audit_status
FROM deliveries
