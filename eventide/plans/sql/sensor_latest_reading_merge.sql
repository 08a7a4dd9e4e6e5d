-- Each sensor's most recently arrived reading.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)
SELECT id, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc FROM k GROUP BY id
