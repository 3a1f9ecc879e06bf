WITH wdistinct AS (SELECT DISTINCT * FROM weather_hourly),
wdedup AS (
  SELECT ts, count(*) AS n_versions, avg(temperature) AS temperature, min(summary) AS summary
  FROM (SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts, temperature, summary FROM wdistinct)
  WHERE ts IS NOT NULL GROUP BY ts
)
SELECT ts, n_versions, temperature, summary FROM wdedup
