{grid_readings},
hourly AS (SELECT lclid, date_trunc('hour', ts) AS hour_ts, CAST(count(*) AS INTEGER) AS n_halves, sum(kwh) AS total_kwh FROM grid GROUP BY ALL)
SELECT * FROM hourly
