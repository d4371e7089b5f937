SELECT device_id,
       count(*) FILTER (anomaly = 'acidification') AS acidification,
       count(*) FILTER (anomaly = 'temperature_drop') AS temperature_drop,
       count(*) FILTER (anomaly = 'h2s_spike') AS h2s_spike,
       count(*) FILTER (anomaly = 'low_methane') AS low_methane,
       count(*) FILTER (anomaly = 'substrate_low') AS substrate_low,
       count(*) FILTER (anomaly = 'overload') AS overload,
       count(*) AS total_count
FROM device_events
WHERE device_kind = 'biogas' AND anomaly <> 'None'
GROUP BY device_id
