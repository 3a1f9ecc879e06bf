{grid_readings},
e AS (SELECT g.*, h.stdortou, h.acorn, h.acorn_grouped FROM grid g JOIN households h ON g.lclid = h.lclid)
SELECT acorn_grouped, CAST(floor(CAST(etext AS DECIMAL(38, 18)) * 10) AS INTEGER) AS bin_tenths, count(*) AS n_readings FROM e WHERE kwh >= 0 GROUP BY ALL
