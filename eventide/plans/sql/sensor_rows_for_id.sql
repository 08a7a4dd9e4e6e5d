-- Readings of sensor wl-00000.
SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE id = 'wl-00000'
