{grid_readings},
e AS (SELECT g.*, h.stdortou, h.acorn, h.acorn_grouped FROM grid g JOIN households h ON g.lclid = h.lclid),
slc AS (SELECT acorn, CAST(hour(ts) * 2 + minute(ts) // 30 AS INTEGER) AS half_hour, count(*) AS n_readings, avg(kwh) AS avg_kwh FROM e GROUP BY ALL)
SELECT acorn, half_hour, avg_kwh FROM (SELECT *, row_number() OVER (PARTITION BY acorn ORDER BY avg_kwh DESC, half_hour) AS rn FROM slc) WHERE rn = 1
