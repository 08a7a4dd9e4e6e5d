-- Views per URL in 10-second arrival windows every 5 seconds, ranked per window.
WITH k AS (SELECT DISTINCT seq, url, arrival_ts FROM click_events WHERE url IS NOT NULL),
w AS (SELECT url, (epoch_us(arrival_ts) // 5000000) * 5000000 - i * 5000000 AS ws FROM k, range(2) t(i)),
c AS (SELECT ws, url, count(*) AS views FROM w GROUP BY ws, url)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, url, views,
       row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rank
FROM c
