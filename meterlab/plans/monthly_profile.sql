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
)
SELECT acorn AS segment, month, month_name, avg(kwh) AS avg_kwh
FROM usage WHERE acorn IN ('ACORN-A', 'ACORN-B', 'ACORN-C', 'ACORN-D') AND year = 2013
GROUP BY ALL ORDER BY segment, month
