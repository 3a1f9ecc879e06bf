{grid_readings},
homes AS (
  SELECT g.lclid, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, h.acorn, count(*) AS n_readings,
    48 * sum(kwh) / count(*) AS daily_kwh
  FROM grid g JOIN households h ON g.lclid = h.lclid GROUP BY ALL
)
SELECT a.lclid, a.year, a.month, a.acorn, a.n_readings, a.daily_kwh, count(b.lclid) AS n_peers, median(b.daily_kwh) AS peer_kwh,
  CAST(count(*) FILTER (WHERE b.daily_kwh < a.daily_kwh - 0.000001) AS DOUBLE) / nullif(count(b.lclid), 0) AS share_lower
FROM homes a LEFT JOIN homes b ON a.acorn = b.acorn AND a.year = b.year AND a.month = b.month AND a.lclid <> b.lclid
GROUP BY ALL
