-- uses: registered_curves
SELECT client_type, count(*) AS total_meters,
       count(*) FILTER (meter_id IN (SELECT meter_id FROM registered_curves GROUP BY meter_id
                                     HAVING round(sum(consumption_kwh), 6) = 0)) AS zero_meters,
       100 * zero_meters / total_meters AS zero_pct
FROM meters
GROUP BY client_type
