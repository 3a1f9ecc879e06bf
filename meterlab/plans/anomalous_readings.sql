{typed_readings},
s AS (SELECT lclid, avg(kwh_frac) AS meter_mean, stddev_pop(kwh_frac) AS meter_sd FROM typed WHERE kwh_frac IS NOT NULL GROUP BY lclid)
SELECT t.lclid, t.tstp, t.kwh_frac AS kwh, s.meter_mean, s.meter_sd, (t.kwh_frac - s.meter_mean) / s.meter_sd AS z
FROM typed t JOIN s ON t.lclid = s.lclid
WHERE t.kwh_frac IS NOT NULL AND s.meter_sd > 0 AND abs(t.kwh_frac - s.meter_mean) > 4 * s.meter_sd
