{grid_readings},
hourly AS (SELECT lclid, date_trunc('hour', ts) AS hour_ts, count(*) AS n_halves, sum(kwh) AS total_kwh FROM grid GROUP BY ALL),
wdedup AS (
  SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S') AS ts, avg(temperature) AS temperature
  FROM (SELECT DISTINCT * FROM weather_hourly) WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') GROUP BY 1
),
pairs AS (
  SELECT hh.acorn_grouped, w.temperature AS x, h.total_kwh AS y, w.temperature < 15.5 AS cold
  FROM hourly h JOIN wdedup w ON h.hour_ts = w.ts JOIN households hh ON hh.lclid = h.lclid
  WHERE h.n_halves = 2 AND w.temperature IS NOT NULL
)
SELECT acorn_grouped,
  count(*) FILTER (cold) AS n_below,
  CASE WHEN count(DISTINCT x) FILTER (cold) > 1 THEN regr_slope(y, x) FILTER (cold) END AS slope_below,
  count(*) FILTER (NOT cold) AS n_above,
  CASE WHEN count(DISTINCT x) FILTER (NOT cold) > 1 THEN regr_slope(y, x) FILTER (NOT cold) END AS slope_above
FROM pairs GROUP BY acorn_grouped
