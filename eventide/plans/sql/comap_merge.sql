-- Reading levels as (n, '') and message values as (0, s).
SELECT vc AS n, '' AS s FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)
UNION ALL
SELECT 0 AS n, value AS s FROM click_messages
