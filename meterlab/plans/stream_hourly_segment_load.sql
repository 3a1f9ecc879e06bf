{typed_readings},
ranked AS (
  SELECT lclid, ts, kwh_frac AS kwh, received_at, etext,
    row_number() OVER (PARTITION BY lclid, ts ORDER BY received_at DESC, etext DESC NULLS LAST) AS rn
  FROM typed WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) <= 2592000000000
),
dedup AS (SELECT lclid, ts, kwh, received_at, etext FROM ranked WHERE rn = 1),
grid AS (SELECT * FROM dedup WHERE epoch_us(ts) % 1800000000 = 0 AND kwh IS NOT NULL),
grid_any AS (SELECT * FROM dedup WHERE epoch_us(ts) % 1800000000 = 0)
SELECT date_trunc('hour', g.ts) AS hour_ts, h.acorn_grouped, count(*) AS n_readings, sum(g.kwh) AS total_kwh
FROM grid g LEFT JOIN households h ON g.lclid = h.lclid GROUP BY ALL
