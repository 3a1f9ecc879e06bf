{grid_readings},
p AS (SELECT lclid, ts, lag(ts) OVER (PARTITION BY lclid ORDER BY ts) AS prev FROM grid_any)
SELECT lclid, prev + INTERVAL 30 MINUTE AS gap_start, ts - INTERVAL 30 MINUTE AS gap_end,
  CAST((epoch_us(ts) - epoch_us(prev)) // 1800000000 - 1 AS BIGINT) AS n_missing
FROM p WHERE epoch_us(ts) - epoch_us(prev) > 1800000000
