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
wk AS (SELECT acorn AS segment, day_of_week, weekday_name, avg(kwh) AS avg_kwh FROM usage WHERE acorn IN ('ACORN-A', 'ACORN-B', 'ACORN-C', 'ACORN-D') AND year IN (2013, 2014) GROUP BY ALL),
mo AS (SELECT acorn AS segment, month, month_name, avg(kwh) AS avg_kwh FROM usage WHERE acorn IN ('ACORN-A', 'ACORN-B', 'ACORN-C', 'ACORN-D') AND year = 2013 GROUP BY ALL),
q AS (SELECT acorn AS segment, month, avg(kwh) AS avg_kwh FROM usage WHERE acorn IN ('ACORN-A', 'ACORN-B', 'ACORN-C', 'ACORN-D') AND year IN (2013, 2014) AND month IN (1, 2, 3) GROUP BY ALL),
pw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY avg_kwh DESC, day_of_week) AS rn FROM wk) WHERE rn = 1),
pm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY avg_kwh DESC, month) AS rn FROM mo) WHERE rn = 1),
segs AS (SELECT DISTINCT acorn AS segment FROM usage WHERE acorn IN ('ACORN-A', 'ACORN-B', 'ACORN-C', 'ACORN-D'))
SELECT s.segment, pw.weekday_name AS peak_weekday, pw.avg_kwh AS peak_weekday_kwh,
  pm.month_name AS peak_month, pm.avg_kwh AS peak_month_kwh,
  (SELECT avg_kwh FROM q WHERE q.segment = s.segment AND q.month = 1) AS jan_kwh,
  (SELECT avg_kwh FROM q WHERE q.segment = s.segment AND q.month = 2) AS feb_kwh,
  (SELECT avg_kwh FROM q WHERE q.segment = s.segment AND q.month = 3) AS mar_kwh
FROM segs s LEFT JOIN pw ON s.segment = pw.segment LEFT JOIN pm ON s.segment = pm.segment
ORDER BY s.segment
