-- Running level sum per sensor.
WITH k AS (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM k
