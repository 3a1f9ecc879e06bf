SELECT lclid, count(*) AS n_rows, count(DISTINCT block) AS n_blocks FROM meter_readings WHERE lclid NOT IN (SELECT lclid FROM households) GROUP BY lclid
