{typed_readings}
SELECT count(*) FILTER (WHERE is_num) AS n_present, count(*) FILTER (WHERE NOT is_num) AS n_missing, avg(kwh_int) AS mean_int, CAST(trunc(avg(kwh_int)) AS INTEGER) AS fill_int, avg(kwh_frac) AS mean_frac FROM typed
