{typed_readings}
SELECT lclid, ts, kwh_frac AS kwh, block, received_at FROM typed WHERE ts IS NOT NULL
