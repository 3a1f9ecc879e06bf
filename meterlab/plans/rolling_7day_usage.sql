{grid_readings},
daily AS (SELECT lclid, CAST(ts AS DATE) AS day, count(*) AS n_readings, sum(kwh) AS total_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh, sum(kwh) / count(*) AS mean_kwh FROM grid GROUP BY ALL)
SELECT lclid, day, total_kwh,
  CAST(count(*) OVER w AS INTEGER) AS n_days, avg(total_kwh) OVER w AS avg_7d
FROM daily WINDOW w AS (PARTITION BY lclid ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
