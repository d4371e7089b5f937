-- uses: measured_events
WITH candidates AS (
    SELECT *, unnest(['max_power', 'min_power']) AS record_kind, power_kw AS record_value
    FROM measured_events WHERE device_kind = 'solar' AND irradiance > 200
    UNION ALL
    SELECT *, 'max_h2s', h2s_ppm FROM measured_events WHERE device_kind = 'biogas'
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_kind
        ORDER BY if(record_kind = 'min_power', 1, -1) * record_value, event_time, event_id) AS place
    FROM candidates WHERE record_value IS NOT NULL
)
SELECT record_kind, device_id, record_value, event_id, event_time, irradiance, panel_temp_c,
       efficiency_pct, ph, digester_temp_c, anomaly, place = 1 AS is_fleet_record
FROM placed
QUALIFY place = min(place) OVER (PARTITION BY record_kind, device_id)
