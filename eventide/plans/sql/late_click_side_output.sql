-- Clicks arriving after their 5-second event window closed.
WITH k AS (SELECT DISTINCT seq, name, url, ts_ms FROM click_events WHERE ts_ms IS NOT NULL AND url IS NOT NULL),
m AS (
  SELECT seq, name, url, ts_ms, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM k
)
SELECT seq, name, url, ts_ms, ws AS window_start_ms, mb - ts_ms AS lag_ms
FROM m WHERE mb >= ws + 5000
