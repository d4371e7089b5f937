-- uses: valid_energy_needs
SELECT hour(read_at)::INT AS hour_of_day, count(*) AS reading_count,
       avg(consumption_kwh) AS avg_kwh, max(consumption_kwh) AS max_kwh,
       rank() OVER (ORDER BY round(avg_kwh, 9) DESC)::INT AS peak_rank
FROM valid_energy_needs
WHERE read_at IS NOT NULL AND consumption_kwh IS NOT NULL
GROUP BY hour_of_day
