-- Clicks paired with the same user's cart actions within 2 seconds either way.
WITH c AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
a AS (SELECT DISTINCT seq, name, action, ts_ms FROM cart_actions WHERE name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT c.name, c.seq AS click_seq, a.seq AS cart_seq, c.ts_ms AS click_ts_ms, a.ts_ms AS cart_ts_ms, c.url, a.action
FROM c JOIN a ON c.name = a.name AND a.ts_ms BETWEEN c.ts_ms - 2000 AND c.ts_ms + 2000
