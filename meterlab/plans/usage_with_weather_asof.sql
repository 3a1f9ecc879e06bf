{typed_readings},
weather AS (
  SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts, *
  FROM weather_hourly
),
wh AS (SELECT ts, avg(temperature) AS temperature, min(summary) AS summary FROM weather WHERE ts IS NOT NULL GROUP BY ts)
SELECT r.lclid, r.ts, r.kwh_frac AS kwh,
  CASE WHEN w.ts > r.ts - INTERVAL 60 MINUTE THEN w.ts END AS weather_ts,
  CASE WHEN w.ts > r.ts - INTERVAL 60 MINUTE THEN w.temperature END AS temperature,
  CASE WHEN w.ts > r.ts - INTERVAL 60 MINUTE THEN w.summary END AS summary
FROM typed r ASOF LEFT JOIN wh w ON r.ts >= w.ts
