-- uses: valid_incidents
SELECT severity,
       coalesce(list_position(['Critique', 'Haute', 'Moyenne', 'Faible'], severity), 5)
           AS severity_rank,
       count(*) AS incident_count, count(*) FILTER (NOT resolved) AS unresolved_count,
       count(*) FILTER (resolved) AS resolved_count
FROM valid_incidents
GROUP BY severity
