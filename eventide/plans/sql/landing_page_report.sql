-- Visits by first page: those of one click, and those followed by an order within 30 minutes of their end.
WITH k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS enters FROM k WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq)),
n AS (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g),
v AS (SELECT name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS views, list(url ORDER BY ts_ms, seq)[1] AS entry_url FROM n GROUP BY name, visit),
o AS (SELECT *, EXISTS (SELECT 1 FROM cart_actions c WHERE c.name = v.name AND c.action = 'order' AND c.ts_ms BETWEEN v.start_ms AND v.end_ms + 1800000) AS orders
      FROM v WHERE entry_url IS NOT NULL)
SELECT entry_url, count(*) AS visits, count(*) FILTER (views = 1) AS bounces, count(*) FILTER (orders) AS ordering,
       count(*) FILTER (views = 1) / count(*) AS bounce_rate, count(*) FILTER (orders) / count(*) AS order_rate
FROM o GROUP BY entry_url
