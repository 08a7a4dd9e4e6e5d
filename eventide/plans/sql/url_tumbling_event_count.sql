-- Views per URL per 5-second event window, clicks arriving after the window closed left out.
WITH k AS (SELECT DISTINCT seq, url, ts_ms FROM click_events WHERE ts_ms IS NOT NULL AND url IS NOT NULL),
m AS (
  SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM k
)
SELECT url, ws AS window_start_ms, ws + 5000 AS window_end_ms, count(*) AS views
FROM m WHERE mb IS NULL OR mb < ws + 5000
GROUP BY url, ws
