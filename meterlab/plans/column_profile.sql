SELECT 1 AS position, 'lclid' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE lclid IS NULL) AS n_null FROM meter_readings
UNION ALL
SELECT 2 AS position, 'tstp' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE tstp IS NULL) AS n_null FROM meter_readings
UNION ALL
SELECT 3 AS position, 'energy_kwh_hh' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE energy_kwh_hh IS NULL) AS n_null FROM meter_readings
UNION ALL
SELECT 4 AS position, 'block' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE block IS NULL) AS n_null FROM meter_readings
UNION ALL
SELECT 5 AS position, 'received_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE received_at IS NULL) AS n_null FROM meter_readings
