{grid_readings}
SELECT lclid, count(*) AS n_readings, avg(kwh) AS mean_kwh, max(kwh) AS max_kwh, avg(kwh) / max(kwh) AS load_factor FROM grid GROUP BY lclid HAVING max(kwh) > 0
