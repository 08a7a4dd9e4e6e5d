-- Open visits at every start of a visit or an hour; each hour's greatest number and its first moment.
WITH k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS enters FROM k WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq)),
n AS (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g),
v AS (SELECT name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS views, list(url ORDER BY ts_ms, seq)[1] AS entry_url FROM n GROUP BY name, visit),
m AS (SELECT start_ms AS t FROM v WHERE start_ms BETWEEN -62135596800000 AND 253402300799999
      UNION SELECT unnest(range(start_ms - ((start_ms % 3600000) + 3600000) % 3600000 + 3600000, end_ms + 1, 3600000)) FROM v),
c AS (SELECT t, count(*) AS open FROM m JOIN v ON t BETWEEN start_ms AND end_ms GROUP BY t)
SELECT t - ((t % 3600000) + 3600000) % 3600000 AS hour_start_ms, max(open) AS peak, arg_min(t, (-open, t)) AS peak_ms FROM c GROUP BY hour_start_ms
