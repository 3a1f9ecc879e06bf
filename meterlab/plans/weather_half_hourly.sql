WITH wdistinct AS (SELECT DISTINCT * FROM weather_hourly),
wdedup AS (
  SELECT ts, count(*) AS n_versions, avg(temperature) AS temperature, min(summary) AS summary
  FROM (SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
      THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts, temperature, summary FROM wdistinct)
  WHERE ts IS NOT NULL GROUP BY ts
),
obs AS (SELECT ts, temperature FROM wdedup WHERE temperature IS NOT NULL),
t AS (SELECT unnest(generate_series((SELECT min(ts) FROM obs), (SELECT max(ts) FROM obs), INTERVAL 30 MINUTE)) AS ts),
pa AS (SELECT t.ts, p.ts AS ta, p.temperature AS va FROM t ASOF JOIN obs p ON t.ts >= p.ts),
pb AS (SELECT pa.*, n.ts AS tb, n.temperature AS vb FROM pa ASOF JOIN obs n ON pa.ts <= n.ts)
SELECT pb.ts,
  CASE WHEN ta = pb.ts THEN va ELSE va + (vb - va) * (epoch_us(pb.ts) - epoch_us(ta)) / (epoch_us(tb) - epoch_us(ta)) END AS temperature,
  w.summary, ta <> pb.ts AS interpolated
FROM pb LEFT JOIN wdedup w ON w.ts = date_trunc('hour', pb.ts)
ORDER BY pb.ts
