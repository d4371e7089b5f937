-- uses: battery_dispatch_hourly
SELECT * FROM battery_dispatch_hourly
