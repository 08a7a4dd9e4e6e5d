-- For each click, the same user's clicks in the ten seconds from it on; each user's greatest count.
WITH k AS (SELECT DISTINCT seq, name, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
n AS (SELECT name, ts_ms, count(*) OVER (PARTITION BY name ORDER BY ts_ms RANGE BETWEEN CURRENT ROW AND 9999 FOLLOWING) AS n FROM k)
SELECT name, count(*) AS clicks, max(n) AS peak_clicks, arg_min(ts_ms, (-n, ts_ms)) AS peak_start_ms FROM n GROUP BY name
