{typed_readings},
clean AS (
  SELECT lclid, ts,
    coalesce(kwh_frac, (SELECT avg(kwh_frac) FROM typed)) AS kwh,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(day(ts) AS INTEGER) AS day_of_month,
    dayname(ts) AS weekday_name, monthname(ts) AS month_name
  FROM typed
),
usage AS (
  SELECT c.*, h.stdortou, h.acorn, h.acorn_grouped, h.file
  FROM clean c LEFT JOIN households h ON c.lclid = h.lclid
)
SELECT acorn AS segment, avg(kwh) FILTER (WHERE month = 1) AS m01, avg(kwh) FILTER (WHERE month = 2) AS m02, avg(kwh) FILTER (WHERE month = 3) AS m03, avg(kwh) FILTER (WHERE month = 4) AS m04, avg(kwh) FILTER (WHERE month = 5) AS m05, avg(kwh) FILTER (WHERE month = 6) AS m06, avg(kwh) FILTER (WHERE month = 7) AS m07, avg(kwh) FILTER (WHERE month = 8) AS m08, avg(kwh) FILTER (WHERE month = 9) AS m09, avg(kwh) FILTER (WHERE month = 10) AS m10, avg(kwh) FILTER (WHERE month = 11) AS m11, avg(kwh) FILTER (WHERE month = 12) AS m12
FROM usage WHERE file IS NOT NULL AND year = 2013 GROUP BY acorn
