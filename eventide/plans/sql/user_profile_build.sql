-- Clicks, visits and cart actions of each user.
WITH k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS enters FROM k WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq)),
n AS (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g),
v AS (SELECT name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS views, list(url ORDER BY ts_ms, seq)[1] AS entry_url FROM n GROUP BY name, visit),
a AS (SELECT DISTINCT seq, name, action, ts_ms FROM cart_actions WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
t AS (SELECT name, arg_min(url, (-n, url)) AS top_url FROM (SELECT name, url, count(*) AS n FROM k WHERE url IS NOT NULL GROUP BY ALL) GROUP BY name),
c AS (SELECT name, min(ts_ms) AS lo, max(ts_ms) AS hi, count(*) AS clicks FROM k GROUP BY name),
s AS (SELECT name, count(*) AS visits FROM v GROUP BY name),
b AS (SELECT name, min(ts_ms) AS lo, max(ts_ms) AS hi, count(*) FILTER (action = 'order') AS orders, count(*) FILTER (action = 'pay') AS payments,
             list(action ORDER BY ts_ms DESC, seq DESC)[1] AS last_action FROM a GROUP BY name)
SELECT name, least(c.lo, b.lo) AS first_ms, greatest(c.hi, b.hi) AS last_ms, coalesce(clicks, 0) AS clicks, coalesce(visits, 0) AS visits, top_url,
       coalesce(orders, 0) AS orders, coalesce(payments, 0) AS payments, last_action
FROM c FULL JOIN b USING (name) LEFT JOIN s USING (name) LEFT JOIN t USING (name)
