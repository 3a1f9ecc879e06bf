{typed_readings}
SELECT lclid, max(ts) AS last_ts, max(received_at) AS last_received_at, count(*) AS n_rows FROM typed GROUP BY lclid
