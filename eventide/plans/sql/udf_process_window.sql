-- Readings and highest level per sensor and 5-second event window, with readings per second.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts IS NOT NULL),
w AS (SELECT id, ts * 1000 - (((ts * 1000 % 5000) + 5000) % 5000) AS ws, vc FROM k)
SELECT id, ws AS window_start_ms, ws + 5000 AS window_end_ms, count(*) AS readings, max(vc) AS max_level,
       count(*) / 5.0 AS readings_per_second
FROM w GROUP BY id, ws
