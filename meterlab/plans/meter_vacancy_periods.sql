{both_phases},
halves AS (
  SELECT lclid, epoch_us(ts) // 1800000000 AS h, coalesce(bool_or(kwh > 0), false) AS used, count(kwh) > 0 AS reported FROM dedup GROUP BY ALL
),
span AS (SELECT lclid, unnest(range(min(h), max(h) + 1)) AS h FROM halves GROUP BY lclid),
filled AS (
  SELECT lclid, h, coalesce(used, false) AS used, coalesce(reported, false) AS reported,
    count(*) FILTER (used) OVER (PARTITION BY lclid ORDER BY h) AS run
  FROM span LEFT JOIN halves USING (lclid, h)
)
SELECT lclid, make_timestamp(min(h) * 1800000000) AS period_start, make_timestamp(max(h) * 1800000000) AS period_end,
  count(*) AS n_halves, count(*) FILTER (reported) AS n_reported
FROM filled WHERE NOT used GROUP BY lclid, run HAVING count(*) >= 48
