SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(time, '%Y-%m-%d') AS DATE) END AS day, temperature_max, temperature_min, apparent_temperature_max, apparent_temperature_min, dew_point, humidity, pressure, wind_speed, wind_bearing, cloud_cover, uv_index, visibility, precip_type, icon, summary, temperature_max_time, temperature_min_time, sunrise_time, sunset_time, moon_phase FROM weather_daily
