-- uses: valid_storage_units
SELECT line_id, folder, battery_id, zone_name, capacity_mwh,
       try_cast(regexp_extract(trim(charge_text, ' '), '^[+-]?\d+(\.\d+)?$') AS DOUBLE)
           AS charge_pct
FROM valid_storage_units
WHERE unit_state = 'Disponible' AND charge_pct > 50
