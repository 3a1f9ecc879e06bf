{typed_readings}
SELECT lclid, count(*) AS n_rows, count(*) FILTER (WHERE epoch_us(ts) % 1800000000 <> 0) AS n_off_grid,
  count(*) FILTER (WHERE epoch_us(ts) % 1800000000 <> 0) / count(*) AS off_grid_share
FROM typed WHERE ts IS NOT NULL GROUP BY lclid HAVING count(*) FILTER (WHERE epoch_us(ts) % 1800000000 <> 0) > 0
