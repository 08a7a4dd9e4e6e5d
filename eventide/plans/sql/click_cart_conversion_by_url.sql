-- Share of clicks per URL with a cart action of the same user within 2 seconds.
WITH c AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events
           WHERE name IS NOT NULL AND ts_ms IS NOT NULL AND url IS NOT NULL),
a AS (SELECT DISTINCT seq, name, ts_ms FROM cart_actions WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT c.url, EXISTS (SELECT 1 FROM a WHERE a.name = c.name AND a.ts_ms BETWEEN c.ts_ms - 2000 AND c.ts_ms + 2000) AS hit FROM c)
SELECT url, count(*) AS clicks, count(*) FILTER (WHERE hit) AS converted,
       count(*) FILTER (WHERE hit) / count(*) AS rate
FROM f GROUP BY url
