{grid_readings},
z AS (SELECT lclid, ts, epoch_us(ts) // 1800000000 - row_number() OVER (PARTITION BY lclid ORDER BY ts) AS g FROM grid WHERE kwh = 0)
SELECT lclid, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_halves FROM z GROUP BY lclid, g HAVING count(*) >= 4
