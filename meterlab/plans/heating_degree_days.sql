{grid_readings},
daily AS (SELECT lclid, CAST(ts AS DATE) AS day, count(*) AS n_readings, sum(kwh) AS total_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh, sum(kwh) / count(*) AS mean_kwh FROM grid GROUP BY ALL),
wd AS (SELECT CAST(try_strptime(time, '%Y-%m-%d') AS DATE) AS day, temperature_max, temperature_min FROM weather_daily
  WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2}') AND temperature_max IS NOT NULL AND temperature_min IS NOT NULL)
SELECT wd.day, greatest(0.0, 15.5 - (temperature_max + temperature_min) / 2) AS hdd,
  count(*) AS n_meters, sum(total_kwh) AS total_kwh, sum(total_kwh) / count(*) AS kwh_per_meter
FROM wd JOIN daily d ON d.day = wd.day WHERE d.n_readings = 48 AND wd.day IS NOT NULL GROUP BY wd.day, temperature_max, temperature_min
