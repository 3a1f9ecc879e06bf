{grid_readings},
e AS (SELECT g.*, h.stdortou, h.acorn, h.acorn_grouped FROM grid g JOIN households h ON g.lclid = h.lclid)
SELECT acorn, CAST(rank AS INTEGER) AS rank, lclid, total_kwh, n_readings FROM (
  SELECT acorn, lclid, sum(kwh) AS total_kwh, count(*) AS n_readings,
    row_number() OVER (PARTITION BY acorn ORDER BY sum(kwh) DESC, lclid) AS rank
  FROM e WHERE year(ts) = 2013 GROUP BY acorn, lclid) WHERE rank <= 10
