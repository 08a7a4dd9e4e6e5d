-- Sum of levels of at least 30 per sensor.
WITH k AS (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc >= 30)
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM k GROUP BY id
