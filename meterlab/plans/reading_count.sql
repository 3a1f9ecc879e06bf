SELECT block, count(*) AS n_rows FROM meter_readings GROUP BY block UNION ALL SELECT NULL, count(*) FROM meter_readings
