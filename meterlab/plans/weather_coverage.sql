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
)
SELECT column_name, n_rows, n_missing, CASE WHEN n_rows > 0 THEN n_missing / n_rows END AS missing_fraction FROM (
SELECT 'lclid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE lclid IS NULL) AS n_missing FROM uw
UNION ALL
SELECT 'kwh' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE kwh IS NULL) AS n_missing FROM uw
UNION ALL
SELECT 'year' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE year IS NULL) AS n_missing FROM uw
UNION ALL
SELECT 'month_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE month_name IS NULL) AS n_missing FROM uw
UNION ALL
SELECT 'weekday_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE weekday_name IS NULL) AS n_missing FROM uw
UNION ALL
SELECT 'acorn' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE acorn IS NULL) AS n_missing FROM uw
UNION ALL
SELECT 'acorn_grouped' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE acorn_grouped IS NULL) AS n_missing FROM uw
UNION ALL
SELECT 'temperature' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS n_missing FROM uw
UNION ALL
SELECT 'summary' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE summary IS NULL) AS n_missing FROM uw)
