{grid_readings}
SELECT lclid, max(kwh) AS peak_kwh, min(ts) FILTER (WHERE kwh = (SELECT max(kwh) FROM grid g2 WHERE g2.lclid = grid.lclid)) AS peak_ts FROM grid GROUP BY lclid
