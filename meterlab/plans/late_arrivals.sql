{typed_readings}
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS n_rows,
  count(*) FILTER (WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 172800000000) AS n_late,
  max((epoch_us(received_at) - epoch_us(ts)) / 3600000000.0) AS max_delay_hours
FROM typed GROUP BY 1
