SELECT event_id, device_kind, device_id, plant_name, event_time, ingested_at, anomaly, zone_name,
       capacity_kw,
       if(isnan(power_kw), NULL, power_kw) AS power_kw,
       if(isnan(wind_speed_ms), NULL, wind_speed_ms) AS wind_speed_ms,
       if(isnan(generator_temp_c), NULL, generator_temp_c) AS generator_temp_c,
       if(isnan(vibration_mm_s), NULL, vibration_mm_s) AS vibration_mm_s,
       if(isnan(irradiance), NULL, irradiance) AS irradiance,
       if(isnan(panel_temp_c), NULL, panel_temp_c) AS panel_temp_c,
       if(isnan(efficiency_pct), NULL, efficiency_pct) AS efficiency_pct,
       if(isnan(digester_temp_c), NULL, digester_temp_c) AS digester_temp_c,
       if(isnan(ph), NULL, ph) AS ph,
       if(isnan(gas_flow_m3h), NULL, gas_flow_m3h) AS gas_flow_m3h,
       if(isnan(methane_pct), NULL, methane_pct) AS methane_pct,
       if(isnan(h2s_ppm), NULL, h2s_ppm) AS h2s_ppm
FROM device_events
