{grid_readings}
SELECT lclid, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_readings, sum(kwh) AS total_kwh FROM grid GROUP BY ALL
