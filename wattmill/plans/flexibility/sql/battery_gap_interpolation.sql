-- uses: valid_battery_readings
WITH instants AS (
    SELECT battery_id, site_id, read_at, avg(soc_pct) AS soc, avg(power_mw) AS mw
    FROM valid_battery_readings
    WHERE read_at IS NOT NULL AND battery_id IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL
), estimated AS (
    SELECT *, lead(read_at) OVER series <= lag(read_at) OVER series + INTERVAL 1 HOUR AS narrow,
           (lag(soc) OVER series + lead(soc) OVER series) / 2 AS soc_between,
           (lag(mw) OVER series + lead(mw) OVER series) / 2 AS mw_between
    FROM instants WINDOW series AS (PARTITION BY battery_id, site_id ORDER BY read_at)
)
SELECT battery_id, site_id, read_at, coalesce(soc, if(narrow, soc_between, NULL)) AS soc_pct,
       coalesce(mw, if(narrow, mw_between, NULL)) AS power_mw,
       soc_pct IS DISTINCT FROM soc OR power_mw IS DISTINCT FROM mw AS interpolated
FROM estimated
