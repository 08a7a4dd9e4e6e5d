-- Zero-delay watermark seen by each click.
WITH k AS (SELECT DISTINCT seq, ts_ms FROM click_events WHERE ts_ms IS NOT NULL)
SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_ms
FROM k
