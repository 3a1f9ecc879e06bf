{typed_readings},
clean AS (
  SELECT lclid, ts,
    coalesce(kwh_frac, (SELECT avg(kwh_frac) FROM typed)) AS kwh,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(day(ts) AS INTEGER) AS day_of_month,
    dayname(ts) AS weekday_name, monthname(ts) AS month_name
  FROM typed
),
weather AS (
  SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts, *
  FROM weather_hourly
)
SELECT w.summary, count(*) AS n_readings, avg(c.kwh) AS avg_kwh, avg(w.temperature) AS avg_temperature
FROM clean c JOIN weather w ON date_trunc('hour', c.ts) = w.ts
WHERE w.summary IS NOT NULL GROUP BY w.summary HAVING avg(c.kwh) IS NOT NULL AND avg(w.temperature) IS NOT NULL
