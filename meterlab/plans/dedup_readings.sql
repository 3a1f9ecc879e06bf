{grid_readings}
SELECT lclid, ts, kwh, received_at FROM dedup
