-- uses: valid_faults, valid_storage_units, crisis_backup_batteries
WITH records AS (
    SELECT *, fault_id IS NULL OR line_id = max(line_id) OVER (PARTITION BY folder, fault_id)
                  AS is_last
    FROM valid_faults
), damage AS (
    SELECT folder, count(*) FILTER (is_last) AS fault_count,
           count(*) FILTER (severity = 'Critique') AS critical_count,
           1 + (critical_count > 5)::INT + (critical_count > 10)::INT AS crisis_level,
           sum(lost_mw) FILTER (is_last) AS lost_mw
    FROM records GROUP BY folder
), reserves AS (
    SELECT folder, count(*) AS units, sum(capacity_mwh * charge_pct / 100) AS mwh
    FROM crisis_backup_batteries AS unit
    WHERE NOT EXISTS (SELECT 1 FROM valid_storage_units AS later
                      WHERE later.folder = unit.folder AND later.battery_id = unit.battery_id
                        AND later.line_id > unit.line_id)
    GROUP BY folder
)
SELECT damage.*, coalesce(units, 0) AS backup_units, coalesce(mwh, 0) AS backup_mwh,
       backup_mwh / nullif(lost_mw, 0) AS backup_hours
FROM damage LEFT JOIN reserves USING (folder)
