WITH weather AS (
  SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts, *
  FROM weather_hourly
)
SELECT ts, temperature, apparent_temperature, dew_point, humidity, pressure, wind_speed,
  wind_bearing, visibility, precip_type, icon, summary,
  CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day_of_month,
  dayname(ts) AS weekday_name, monthname(ts) AS month_name
FROM weather
