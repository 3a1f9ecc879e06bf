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
SELECT acorn AS segment, month,
  avg(kwh) FILTER (WHERE year = 2013) AS avg_2013, avg(kwh) FILTER (WHERE year = 2014) AS avg_2014,
  avg(kwh) FILTER (WHERE year = 2014) - avg(kwh) FILTER (WHERE year = 2013) AS change,
  count(*) FILTER (WHERE year = 2013) AS n_2013, count(*) FILTER (WHERE year = 2014) AS n_2014
FROM usage WHERE acorn IN ('ACORN-A', 'ACORN-B', 'ACORN-C', 'ACORN-D') AND year IN (2013, 2014) AND month IN (1, 2, 3) GROUP BY acorn, month
