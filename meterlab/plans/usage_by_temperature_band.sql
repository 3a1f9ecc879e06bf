{grid_readings},
hourly AS (SELECT lclid, date_trunc('hour', ts) AS hour_ts, CAST(count(*) AS INTEGER) AS n_halves, sum(kwh) AS total_kwh FROM grid GROUP BY ALL),
wdistinct AS (SELECT DISTINCT * FROM weather_hourly),
wdedup AS (
  SELECT ts, count(*) AS n_versions, avg(temperature) AS temperature, min(summary) AS summary
  FROM (SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts, temperature, summary FROM wdistinct)
  WHERE ts IS NOT NULL GROUP BY ts
),
pairs AS (SELECT h.*, w.temperature FROM hourly h JOIN wdedup w ON h.hour_ts = w.ts WHERE h.n_halves = 2 AND w.temperature IS NOT NULL)
SELECT CAST(floor(temperature / 2) * 2 AS INTEGER) AS band_low, count(*) AS n_meter_hours, avg(total_kwh) AS avg_kwh FROM pairs GROUP BY ALL
