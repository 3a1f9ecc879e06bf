{grid_readings},
g AS (SELECT lclid, ts, kwh FROM grid),
span AS (SELECT lclid, min(ts) AS lo, max(ts) AS hi FROM g GROUP BY lclid),
t AS (SELECT lclid, unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS ts FROM span),
pa AS (SELECT t.lclid, t.ts, p.ts AS ta, p.kwh AS va FROM t ASOF JOIN g p ON t.lclid = p.lclid AND t.ts >= p.ts),
pb AS (SELECT pa.*, n.ts AS tb, n.kwh AS vb FROM pa ASOF JOIN g n ON pa.lclid = n.lclid AND pa.ts <= n.ts)
SELECT lclid, ts,
  CASE WHEN ta = ts THEN va ELSE va + (vb - va) * (epoch_us(ts) - epoch_us(ta)) / (epoch_us(tb) - epoch_us(ta)) END AS kwh,
  ta <> ts AS filled
FROM pb
