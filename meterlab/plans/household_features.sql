{grid_readings},
coverage AS (
  SELECT lclid, count(kwh) / (date_diff('minute', min(ts), max(ts)) / 30 + 1) AS completeness FROM grid_any GROUP BY lclid
),
daily AS (SELECT lclid, CAST(ts AS DATE) AS day, count(*) AS n, sum(kwh) AS kwh FROM grid GROUP BY ALL),
full_days AS (SELECT lclid, count(*) AS n_days, avg(kwh) AS daily_kwh FROM daily WHERE n = 48 GROUP BY lclid),
totals AS (
  SELECT lclid, avg(kwh) AS mean, max(kwh) AS most, sum(kwh) AS kwh, coalesce(sum(kwh) FILTER (hour(ts) BETWEEN 16 AND 19), 0) AS peak,
    avg(kwh) FILTER (isodow(ts) > 5) AS weekend, avg(kwh) FILTER (isodow(ts) <= 5) AS weekday
  FROM grid GROUP BY lclid
)
SELECT h.lclid, stdortou, acorn, acorn_grouped, completeness, coalesce(n_days, 0) AS n_days, daily_kwh,
  CASE WHEN most > 0 THEN mean / most END AS load_factor, CASE WHEN kwh > 0 THEN peak / kwh END AS peak_share,
  CASE WHEN weekday > 0 THEN weekend / weekday END AS weekend_ratio
FROM households h LEFT JOIN coverage USING (lclid) LEFT JOIN full_days USING (lclid) LEFT JOIN totals USING (lclid)
