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
SELECT CASE grouping(acorn_grouped, acorn) WHEN 0 THEN 'segment' WHEN 1 THEN 'group' ELSE 'all' END AS level,
  acorn_grouped, acorn, count(*) AS n_readings, avg(kwh) AS avg_kwh
FROM usage WHERE file IS NOT NULL AND year = 2013
GROUP BY ROLLUP (acorn_grouped, acorn)
