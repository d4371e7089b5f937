-- uses: valid_faults
WITH graded AS (
    SELECT *, count(*) FILTER (severity = 'Critique') OVER (PARTITION BY folder) AS critical_count,
           1 + (critical_count > 5)::INT + (critical_count > 10)::INT AS crisis_level
    FROM valid_faults
)
SELECT line_id, folder, critical_count, crisis_level,
       row_number() OVER (
           PARTITION BY folder
           ORDER BY list_position(['Critique', 'Majeure', 'Mineure'], severity) NULLS LAST,
                    priority NULLS LAST, line_id) AS repair_order,
       fault_id, severity, priority, lost_mw
FROM graded
WHERE severity = 'Critique' OR (severity = 'Majeure' AND crisis_level = 2) OR crisis_level = 3
