-- Visits of each user: runs of clicks with pauses of at most 30 minutes.
WITH k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS enters FROM k WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq)),
v AS (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS views,
       list(url ORDER BY ts_ms, seq)[1] AS entry_url, list(url ORDER BY ts_ms, seq)[-1] AS exit_url
FROM v GROUP BY name, visit
