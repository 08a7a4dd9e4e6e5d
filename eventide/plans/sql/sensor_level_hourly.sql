-- Levels of each sensor by event-time hour, without faults.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts IS NOT NULL AND vc <> -1)
SELECT id, CAST(floor(ts / 3600) AS BIGINT) * 3600 AS hour_start, count(*) AS readings, min(vc) AS min_level,
       max(vc) AS max_level, avg(vc) AS avg_level, list(vc ORDER BY ts, seq)[-1] AS last_level
FROM k GROUP BY id, hour_start
