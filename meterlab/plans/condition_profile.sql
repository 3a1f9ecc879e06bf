{typed_readings},
clean AS (
  SELECT lclid, ts,
    coalesce(kwh_int, (SELECT CAST(trunc(avg(kwh_int)) AS INTEGER) FROM typed)) AS kwh,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(day(ts) AS INTEGER) AS day_of_month,
    dayname(ts) AS weekday_name, monthname(ts) AS month_name
  FROM typed
),
usage AS (
  SELECT c.*, h.stdortou, h.acorn, h.acorn_grouped, h.file
  FROM clean c LEFT JOIN households h ON c.lclid = h.lclid
),
weather AS (
  SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts, *
  FROM weather_hourly
),
uw AS (
  SELECT u.lclid, u.kwh, u.year, u.month_name, u.weekday_name, u.acorn, u.acorn_grouped,
         w.temperature, w.summary
  FROM usage u LEFT JOIN weather w ON u.ts = w.ts
),
cp AS (SELECT summary, avg(kwh) AS avg_kwh, avg(temperature) AS avg_temperature FROM uw GROUP BY summary HAVING summary IS NOT NULL AND avg(kwh) IS NOT NULL AND avg(temperature) IS NOT NULL)
SELECT * FROM cp
