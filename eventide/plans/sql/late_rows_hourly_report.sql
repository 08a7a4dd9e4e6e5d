-- Readings and late readings per sensor and event hour.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts IS NOT NULL),
m AS (
  SELECT seq, id, ts, vc, ts * 1000 AS ev, ts * 1000 - (((ts * 1000 % 5000) + 5000) % 5000) AS ws,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM k
)
SELECT id, ev - (((ev % 3600000) + 3600000) % 3600000) AS hour_start_ms, count(*) AS readings,
       count(*) FILTER (WHERE mb >= ws + 10000) AS late,
       count(*) FILTER (WHERE mb >= ws + 10000) / count(*) AS late_share
FROM m GROUP BY 1, 2
