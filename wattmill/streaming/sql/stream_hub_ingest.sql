WITH formats(device_kind, id_field, plant_field, temperature_field) AS (VALUES
    ('wind', 'TurbineId', 'ParkName', 'GeneratorTempC'),
    ('solar', 'InverterId', 'FarmName', 'PanelTempC'),
    ('biogas', 'DigesterId', 'PlantName', 'DigesteurTempC')
), parsed AS (
    SELECT line_id, formats.*, if(json_valid(line_text), line_text, NULL)::JSON AS body
    FROM landing_lines JOIN formats ON file_name = device_kind || '.jsonl'
), spelled AS (
    SELECT *, regexp_extract(
                  regexp_replace(body ->> 'Timestamp',
                      '^(\d{4})(\d\d)(\d\d)T(\d\d)(?:(\d\d)(\d\d(?:[.,]\d+)?)?)?([Z+-].*)$',
                      '\1-\2-\3T\4;\5;\6\7').regexp_replace(';(\d)', ':\1', 'g').replace(';', ''),
                  '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]))(?::(\d\d)(?::(\d\d)(?:[.,](\d+))?)?)?'
                      || '(Z|[+-]\d\d(?::?\d\d)?)$',
                  ['hour', 'minute', 'second', 'fraction', 'zone']) AS sent
    FROM parsed
), decoded AS (
    SELECT line_id,
           if(json_type(body -> id_field) = 'VARCHAR', body ->> id_field, NULL) AS device_id,
           timezone('UTC', try_cast(
               sent.hour || ':' || lpad(sent.minute, 2, '0') || ':' || lpad(sent.second, 2, '0')
               || '.' || sent.fraction || '0' || sent.zone AS TIMESTAMPTZ)) AS event_time,
           if(json_type(body -> plant_field) = 'VARCHAR', body ->> plant_field, NULL) AS plant_name,
           try_cast((body -> 'PowerOutputKW')::VARCHAR AS DOUBLE) AS power_kw,
           try_cast((body -> temperature_field)::VARCHAR AS DOUBLE) AS temperature_c,
           if(device_kind <> 'wind' AND json_type(body -> 'Anomaly') = 'VARCHAR',
              body ->> 'Anomaly', NULL) AS anomaly
    FROM spelled
), usable AS (
    SELECT * FROM decoded WHERE device_id <> '' AND event_time IS NOT NULL
)
SELECT line_id, device_kind, device_id IS NOT NULL AS accepted, usable.* EXCLUDE (line_id)
FROM parsed LEFT JOIN usable USING (line_id)
