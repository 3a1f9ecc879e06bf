{grid_readings}
SELECT lclid, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, sum(kwh) AS total_kwh,
  coalesce(sum(kwh) FILTER (WHERE CAST(hour(ts) * 2 + minute(ts) // 30 AS INTEGER) BETWEEN 32 AND 39), 0) AS peak_kwh,
  CASE WHEN sum(kwh) > 0 THEN coalesce(sum(kwh) FILTER (WHERE CAST(hour(ts) * 2 + minute(ts) // 30 AS INTEGER) BETWEEN 32 AND 39), 0) / sum(kwh) END AS peak_share
FROM grid GROUP BY ALL
