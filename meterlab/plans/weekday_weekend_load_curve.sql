{grid_readings},
e AS (SELECT g.*, h.stdortou, h.acorn, h.acorn_grouped FROM grid g JOIN households h ON g.lclid = h.lclid)
SELECT acorn_grouped, CASE WHEN dayofweek(ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, CAST(hour(ts) * 2 + minute(ts) // 30 AS INTEGER) AS half_hour, count(*) AS n_readings, avg(kwh) AS avg_kwh FROM e GROUP BY ALL
