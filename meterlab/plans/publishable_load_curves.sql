{grid_readings},
e AS (
  SELECT g.lclid, kwh, h.acorn_grouped, h.acorn, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    CAST(hour(ts) * 2 + minute(ts) // 30 AS INTEGER) AS half_hour
  FROM grid g JOIN households h ON g.lclid = h.lclid
),
seg AS (SELECT year, month, half_hour, acorn_grouped, acorn, count(DISTINCT lclid) AS n FROM e GROUP BY ALL),
rest AS (
  SELECT e.* FROM e JOIN seg s ON e.year = s.year AND e.month = s.month AND e.half_hour = s.half_hour
    AND e.acorn_grouped IS NOT DISTINCT FROM s.acorn_grouped AND e.acorn IS NOT DISTINCT FROM s.acorn WHERE s.n < 10
),
pool AS (SELECT year, month, half_hour, acorn_grouped, count(DISTINCT lclid) AS n FROM rest GROUP BY ALL),
last AS (
  SELECT r.* FROM rest r JOIN pool p ON r.year = p.year AND r.month = p.month AND r.half_hour = p.half_hour
    AND r.acorn_grouped IS NOT DISTINCT FROM p.acorn_grouped WHERE p.n < 10
)
SELECT year, month, half_hour, 'segment' AS level, acorn_grouped, acorn, count(DISTINCT lclid) AS n_meters, avg(kwh) AS avg_kwh FROM e GROUP BY ALL HAVING count(DISTINCT lclid) >= 10
UNION ALL
SELECT year, month, half_hour, 'group', acorn_grouped, NULL, count(DISTINCT lclid), avg(kwh) FROM rest GROUP BY ALL HAVING count(DISTINCT lclid) >= 10
UNION ALL
SELECT year, month, half_hour, 'all', NULL, NULL, count(DISTINCT lclid), avg(kwh) FROM last GROUP BY ALL HAVING count(DISTINCT lclid) >= 10
