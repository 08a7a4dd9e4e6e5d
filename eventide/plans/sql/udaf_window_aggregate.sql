-- Views, distinct users and their ratio per URL and 5-second event window.
WITH k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws, name FROM k)
SELECT url, ws AS window_start_ms, ws + 5000 AS window_end_ms, count(*) AS views, count(DISTINCT name) AS users,
       CASE WHEN count(DISTINCT name) > 0 THEN count(*) / count(DISTINCT name) END AS views_per_user
FROM w GROUP BY url, ws
