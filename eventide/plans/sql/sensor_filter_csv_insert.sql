-- Readings of sensor wl-00000 as stored in the CSV table.
SELECT id, ts, vc FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings) WHERE id = 'wl-00000'
