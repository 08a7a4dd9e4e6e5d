-- Moves between pages within a visit; a pause of over 30 minutes ends a visit.
WITH k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
m AS (SELECT url AS from_url, lead(url) OVER w AS to_url, lead(ts_ms) OVER w - ts_ms AS pause FROM k WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq))
SELECT from_url, to_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM m WHERE pause <= 1800000 AND from_url IS NOT NULL AND to_url IS NOT NULL
GROUP BY from_url, to_url
