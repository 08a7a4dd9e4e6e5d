-- Views per URL in 6-second event windows every 3 seconds with a 2-second delay.
WITH k AS (SELECT DISTINCT seq, url, ts_ms FROM click_events WHERE ts_ms IS NOT NULL AND url IS NOT NULL),
m AS (
  SELECT url, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM k
),
w AS (SELECT url, mb, ts_ms - (((ts_ms % 3000) + 3000) % 3000) - i * 3000 AS ws FROM m, range(2) t(i))
SELECT url, ws AS window_start_ms, ws + 6000 AS window_end_ms, count(*) AS views
FROM w WHERE mb IS NULL OR mb < ws + 6000 + 2000
GROUP BY url, ws
