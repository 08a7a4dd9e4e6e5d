-- Readings, fault readings (level -1) and missing levels per sensor and event hour.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts IS NOT NULL)
SELECT id, ts * 1000 - (((ts * 1000 % 3600000) + 3600000) % 3600000) AS hour_start_ms, count(*) AS readings,
       count(*) FILTER (WHERE vc = -1) AS faults, count(*) FILTER (WHERE vc IS NULL) AS missing,
       count(*) FILTER (WHERE vc = -1) / count(*) AS fault_share
FROM k GROUP BY 1, 2
