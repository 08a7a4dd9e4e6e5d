-- Page views and exact distinct users per 5-second arrival window.
WITH k AS (SELECT DISTINCT seq, name, arrival_ts FROM click_events),
b AS (SELECT (epoch_us(arrival_ts) // 5000000) * 5000000 AS ws, name FROM k)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*) AS pv, count(DISTINCT name) AS uv,
       CASE WHEN count(DISTINCT name) > 0 THEN count(*) / count(DISTINCT name) END AS views_per_user
FROM b GROUP BY ws
