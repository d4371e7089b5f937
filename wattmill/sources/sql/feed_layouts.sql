-- One letter per field: string, double, int, boolean, day (y) or timestamp.
SELECT * FROM (VALUES
    ('energy_needs', 'tsdsd'), ('wind_production', 'stdds'), ('solar_production', 'sysddd'),
    ('sensors', 'sssystdd'), ('sensor_readings', 'stddddds'), ('incidents', 'sstssbds'),
    ('faults', 'ssssiddissit'), ('storage_units', 'ssssisdsyi'),
    ('source_production', 'yssdid'), ('sector_consumption', 'ssdi'),
    ('solar_parks', 'yssddds'), ('wind_parks', 'ysdds'), ('hydro_plants', 'ssddds'),
    ('battery_readings', 'tssdddi'), ('device_specs', 'siiy'), ('alert_history', 'stss'),
    ('sensor_thresholds', 'sdii'), ('emission_factors', 'sdsi'), ('carbon_prices', 'ydis'),
    ('daily_weather', 'ydddd'), ('esg_targets', 'iiids')
) AS layouts(feed, types)
