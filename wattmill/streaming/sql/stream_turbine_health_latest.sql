-- uses: turbine_health
SELECT * FROM turbine_health
