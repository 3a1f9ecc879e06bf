{typed_readings},
grid_rows AS (SELECT *, date_trunc('month', ts) AS month_start FROM typed WHERE ts IS NOT NULL AND epoch_us(ts) % 1800000000 = 0),
dates AS (SELECT DISTINCT month_start, d AS days_after, CAST(month_start + INTERVAL 1 MONTH + to_days(d) AS TIMESTAMP) AS known_at FROM grid_rows, (VALUES (1), (7), (14), (28)) v(d)),
known AS (
  SELECT d.month_start, d.days_after, g.kwh_frac,
    row_number() OVER (PARTITION BY d.days_after, g.lclid, g.ts ORDER BY g.received_at DESC, g.etext DESC NULLS LAST) AS rn
  FROM dates d JOIN grid_rows g ON g.month_start = d.month_start AND g.received_at < d.known_at
),
final AS (SELECT month_start, kwh_frac, row_number() OVER (PARTITION BY lclid, ts ORDER BY received_at DESC, etext DESC NULLS LAST) AS rn FROM grid_rows),
k AS (SELECT month_start, days_after, count(kwh_frac) AS n, sum(kwh_frac) AS s FROM known WHERE rn = 1 GROUP BY ALL),
f AS (SELECT month_start, count(kwh_frac) AS n, sum(kwh_frac) AS s FROM final WHERE rn = 1 GROUP BY ALL)
SELECT CAST(year(d.month_start) AS INTEGER) AS year, CAST(month(d.month_start) AS INTEGER) AS month, d.days_after, d.known_at,
  coalesce(k.n, 0) AS n_readings, coalesce(k.s, 0) AS total_kwh, f.n AS final_n_readings, coalesce(f.s, 0) AS final_kwh
FROM dates d JOIN f ON d.month_start = f.month_start LEFT JOIN k ON d.month_start = k.month_start AND d.days_after = k.days_after
