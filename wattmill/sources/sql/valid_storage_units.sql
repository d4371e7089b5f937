-- uses: checked_lines
SELECT line_id, folder,
       fields[1] AS battery_id,
       fields[2] AS zone_name,
       fields[3] AS site_name,
       fields[4] AS chemistry,
       try_cast(fields[5] AS INT) AS capacity_mwh,
       fields[6] AS charge_text,
       try_cast(fields[7] AS DOUBLE) AS health_pct,
       fields[8] AS unit_state,
       try_cast(fields[9] AS DATE) AS service_date,
       try_cast(fields[10] AS INT) AS life_cycles
FROM checked_lines
WHERE feed = 'storage_units' AND verdict = 'valid'
