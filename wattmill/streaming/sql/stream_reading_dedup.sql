-- uses: site_readings_clean
SELECT DISTINCT * FROM site_readings_clean
