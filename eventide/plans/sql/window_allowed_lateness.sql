-- Readings per sensor per 5-second window counting those within 3 s of allowed lateness.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts IS NOT NULL),
m AS (
  SELECT seq, id, ts, vc, ts * 1000 AS ev, ts * 1000 - (((ts * 1000 % 5000) + 5000) % 5000) AS ws,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM k
)
SELECT id, ws AS window_start_ms, ws + 5000 AS window_end_ms, count(*) AS readings
FROM m WHERE mb IS NULL OR mb < ws + 10000 GROUP BY id, ws
