SELECT site_id, time_text, sensor_status,
       if(isnan(consumption_mw), NULL, consumption_mw) AS consumption_mw,
       if(isnan(voltage_v), NULL, voltage_v) AS voltage_v,
       if(isnan(frequency_hz), NULL, frequency_hz) AS frequency_hz,
       CASE
           WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
                AND time_text NOT LIKE '0000%'
               THEN try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(time_text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                AND time_text NOT LIKE '%/0000 %'
               THEN try_strptime(time_text, '%d/%m/%Y %H:%M:%S')
       END AS reading_time
FROM site_readings
