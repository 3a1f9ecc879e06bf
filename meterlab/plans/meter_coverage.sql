{grid_readings}
SELECT lclid, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 1800000000 + 1 AS BIGINT) AS n_expected,
  count(kwh) AS n_present,
  count(kwh) / ((epoch_us(max(ts)) - epoch_us(min(ts))) // 1800000000 + 1) AS completeness
FROM grid_any GROUP BY lclid
