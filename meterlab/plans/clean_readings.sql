{typed_readings},
clean AS (
  SELECT lclid, ts,
    coalesce(kwh_int, (SELECT CAST(trunc(avg(kwh_int)) AS INTEGER) FROM typed)) AS kwh,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(day(ts) AS INTEGER) AS day_of_month,
    dayname(ts) AS weekday_name, monthname(ts) AS month_name
  FROM typed
)
SELECT * FROM clean
