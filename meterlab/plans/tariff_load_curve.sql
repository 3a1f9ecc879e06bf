{grid_readings},
e AS (SELECT g.*, h.stdortou, h.acorn, h.acorn_grouped FROM grid g JOIN households h ON g.lclid = h.lclid)
SELECT stdortou, CAST(hour(ts) * 2 + minute(ts) // 30 AS INTEGER) AS half_hour, count(*) AS n_readings, count(DISTINCT lclid) AS n_meters, avg(kwh) AS avg_kwh FROM e WHERE stdortou IN ('Std', 'ToU') GROUP BY ALL
