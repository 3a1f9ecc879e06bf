{typed_readings},
v AS (
  SELECT t.lclid, t.tstp, t.energy_kwh_hh, t.block, t.received_at,
    CASE WHEN t.ts IS NULL THEN 'bad_time' WHEN NOT t.is_num THEN 'bad_energy' WHEN t.kwh_frac < 0 THEN 'negative_energy'
      WHEN epoch_us(t.ts) % 1800000000 <> 0 THEN 'off_grid'
      WHEN t.lclid NOT IN (SELECT lclid FROM households WHERE lclid IS NOT NULL) OR t.lclid IS NULL THEN 'unknown_meter' ELSE 'ok' END AS reason
  FROM typed t)
SELECT * FROM v WHERE reason <> 'ok'
