{typed_readings},
clean AS (
  SELECT lclid, ts,
    coalesce(kwh_int, (SELECT CAST(trunc(avg(kwh_int)) AS INTEGER) FROM typed)) AS kwh,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(day(ts) AS INTEGER) AS day_of_month,
    dayname(ts) AS weekday_name, monthname(ts) AS month_name
  FROM typed
),
raw_clean AS (
  SELECT lclid, ts,
    kwh_int AS kwh,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(day(ts) AS INTEGER) AS day_of_month,
    dayname(ts) AS weekday_name, monthname(ts) AS month_name
  FROM typed
)
SELECT * FROM (
SELECT 'lclid' AS column_name, (SELECT count(*) FILTER (WHERE lclid IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE lclid IS NULL) FROM clean) AS n_null_after
UNION ALL
SELECT 'ts' AS column_name, (SELECT count(*) FILTER (WHERE ts IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE ts IS NULL) FROM clean) AS n_null_after
UNION ALL
SELECT 'kwh' AS column_name, (SELECT count(*) FILTER (WHERE kwh IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE kwh IS NULL) FROM clean) AS n_null_after
UNION ALL
SELECT 'year' AS column_name, (SELECT count(*) FILTER (WHERE year IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE year IS NULL) FROM clean) AS n_null_after
UNION ALL
SELECT 'month' AS column_name, (SELECT count(*) FILTER (WHERE month IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE month IS NULL) FROM clean) AS n_null_after
UNION ALL
SELECT 'day_of_week' AS column_name, (SELECT count(*) FILTER (WHERE day_of_week IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE day_of_week IS NULL) FROM clean) AS n_null_after
UNION ALL
SELECT 'day_of_month' AS column_name, (SELECT count(*) FILTER (WHERE day_of_month IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE day_of_month IS NULL) FROM clean) AS n_null_after
UNION ALL
SELECT 'weekday_name' AS column_name, (SELECT count(*) FILTER (WHERE weekday_name IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE weekday_name IS NULL) FROM clean) AS n_null_after
UNION ALL
SELECT 'month_name' AS column_name, (SELECT count(*) FILTER (WHERE month_name IS NULL) FROM raw_clean) AS n_null_before, (SELECT count(*) FILTER (WHERE month_name IS NULL) FROM clean) AS n_null_after)
