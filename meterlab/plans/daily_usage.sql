{grid_readings},
daily AS (SELECT lclid, CAST(ts AS DATE) AS day, count(*) AS n_readings, sum(kwh) AS total_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh, sum(kwh) / count(*) AS mean_kwh FROM grid GROUP BY ALL)
SELECT * FROM daily
