-- Page views and distinct users per 5-second event window with a 2-second delay.
WITH k AS (SELECT DISTINCT seq, name, ts_ms FROM click_events WHERE ts_ms IS NOT NULL),
m AS (
  SELECT name, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM k
)
SELECT ws AS window_start_ms, ws + 5000 AS window_end_ms, count(*) AS pv, count(DISTINCT name) AS uv,
       CASE WHEN count(DISTINCT name) > 0 THEN count(*) / count(DISTINCT name) END AS views_per_user
FROM m WHERE mb IS NULL OR mb < ws + 5000 + 2000
GROUP BY ws
