SELECT meter_id, client_type, substation_id, reading_date,
       if(isnan(consumption_kwh), NULL, consumption_kwh) AS consumption_kwh,
       if(isnan(max_power_kw), NULL, max_power_kw) AS max_power_kw,
       if(isnan(voltage_avg_v), NULL, voltage_avg_v) AS voltage_avg_v,
       if(isnan(reactive_power_kvar), NULL, reactive_power_kvar) AS reactive_power_kvar
FROM load_curves JOIN meters USING (meter_id)
