SELECT * FROM households WHERE lclid NOT IN (SELECT lclid FROM meter_readings WHERE lclid IS NOT NULL)
