-- Each order with its user's last click up to then.
WITH o AS (SELECT DISTINCT seq, name, ts_ms FROM cart_actions WHERE action = 'order'),
k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
l AS (SELECT name, ts_ms, max(seq) AS seq, arg_max(url, seq) AS url FROM k GROUP BY name, ts_ms)
SELECT o.seq AS order_seq, o.name, o.ts_ms AS order_ts_ms, l.seq AS click_seq, l.ts_ms AS click_ts_ms, l.url
FROM o ASOF LEFT JOIN l ON o.name = l.name AND o.ts_ms >= l.ts_ms
