SELECT DISTINCT * FROM meter_readings
