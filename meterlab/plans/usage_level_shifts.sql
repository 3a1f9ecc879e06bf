{grid_readings},
daily AS (SELECT lclid, CAST(ts AS DATE) AS day, avg(kwh) AS mean_kwh FROM grid GROUP BY ALL),
everyone AS (SELECT day, avg(mean_kwh) AS all_kwh FROM daily GROUP BY day HAVING avg(mean_kwh) > 0),
levels AS (SELECT lclid, day, mean_kwh / all_kwh AS level FROM daily JOIN everyone USING (day)),
parts AS (
  SELECT s.lclid, s.day AS shift_day, count(*) FILTER (WHERE d.day < s.day) AS n_before, count(*) FILTER (WHERE d.day >= s.day) AS n_after,
    avg(d.level) FILTER (WHERE d.day < s.day) AS level_before, avg(d.level) FILTER (WHERE d.day >= s.day) AS level_after,
    1 - (var_pop(d.level) FILTER (WHERE d.day < s.day) * count(*) FILTER (WHERE d.day < s.day)
       + var_pop(d.level) FILTER (WHERE d.day >= s.day) * count(*) FILTER (WHERE d.day >= s.day)) / nullif(var_pop(d.level) * count(*), 0) AS explained
  FROM levels s JOIN levels d ON s.lclid = d.lclid GROUP BY s.lclid, s.day HAVING max(d.level) - min(d.level) > 0.001
)
SELECT lclid, shift_day, n_before, n_after, level_before, level_after, explained FROM parts WHERE n_before >= 7 AND n_after >= 7
QUALIFY row_number() OVER (PARTITION BY lclid ORDER BY round(explained, 9) DESC, shift_day) = 1
