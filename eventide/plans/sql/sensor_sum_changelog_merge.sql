-- Each sensor's total level sum.
WITH k AS (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM k GROUP BY id
