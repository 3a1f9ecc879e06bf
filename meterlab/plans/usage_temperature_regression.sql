{grid_readings},
daily AS (SELECT lclid, CAST(ts AS DATE) AS day, count(*) AS n_readings, sum(kwh) AS total_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh, sum(kwh) / count(*) AS mean_kwh FROM grid GROUP BY ALL),
wd AS (SELECT CAST(try_strptime(time, '%Y-%m-%d') AS DATE) AS day, temperature_max, temperature_min FROM weather_daily
  WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2}') AND temperature_max IS NOT NULL AND temperature_min IS NOT NULL),
pts AS (SELECT h.acorn_grouped, (wd.temperature_max + wd.temperature_min) / 2 AS x, d.total_kwh AS y FROM daily d JOIN households h ON d.lclid = h.lclid JOIN wd ON d.day = wd.day WHERE d.n_readings = 48)
SELECT acorn_grouped, count(*) AS n_points,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM pts GROUP BY acorn_grouped
