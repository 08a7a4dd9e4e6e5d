-- Every stored reading, repeats included.
SELECT seq, id, ts, vc FROM sensor_readings
