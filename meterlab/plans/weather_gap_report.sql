WITH weather AS (
  SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts, *
  FROM weather_hourly
),
cnt AS (SELECT ts, count(*) AS n FROM weather WHERE ts IS NOT NULL GROUP BY ts),
grid AS (SELECT unnest(generate_series((SELECT min(ts) FROM cnt), (SELECT max(ts) FROM cnt), INTERVAL 1 HOUR)) AS hour_ts)
SELECT g.hour_ts, coalesce(c.n, 0) AS n_rows FROM grid g LEFT JOIN cnt c ON g.hour_ts = c.ts WHERE coalesce(c.n, 0) <> 1
