-- Clicks, visits and cart actions of each UTC day.
WITH k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS enters FROM k WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq)),
n AS (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g),
v AS (SELECT name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS views, list(url ORDER BY ts_ms, seq)[1] AS entry_url FROM n GROUP BY name, visit),
c AS (SELECT *, DATE '1970-01-01' + floor(ts_ms / 86400000)::INT AS day FROM k),
f AS (SELECT name, min(day) AS first FROM c GROUP BY name),
a AS (SELECT DISTINCT seq, name, action, DATE '1970-01-01' + floor(ts_ms / 86400000)::INT AS day FROM cart_actions WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
t AS (SELECT day, count(*) AS clicks, count(DISTINCT name) AS visitors, count(DISTINCT name) FILTER (day = first) AS new_visitors FROM c JOIN f USING (name) GROUP BY day),
s AS (SELECT DATE '1970-01-01' + floor(start_ms / 86400000)::INT AS day, count(*) AS visits FROM v GROUP BY day),
b AS (SELECT day, count(*) FILTER (action = 'order') AS orders, count(*) FILTER (action = 'pay') AS payments, count(DISTINCT name) FILTER (action = 'pay') AS buyers FROM a GROUP BY day)
SELECT day, coalesce(clicks, 0) AS clicks, coalesce(visitors, 0) AS visitors, coalesce(new_visitors, 0) AS new_visitors, coalesce(visits, 0) AS visits,
       coalesce(orders, 0) AS orders, coalesce(payments, 0) AS payments, coalesce(buyers, 0) AS buyers
FROM t FULL JOIN b USING (day) LEFT JOIN s USING (day)
