-- uses: gold_curtailment
WITH gains AS (
    SELECT site_id, sum(potential_gain_eur) AS gain_eur,
           count(*) FILTER (potential_gain_eur > 0) AS opportunity_count
    FROM gold_curtailment GROUP BY site_id
)
SELECT *, row_number() OVER largest_first AS gain_position,
       sum(gain_eur) OVER largest_first AS cumulative_gain_eur
FROM gains
WINDOW largest_first AS (ORDER BY round(gain_eur, 6) DESC, site_id)
