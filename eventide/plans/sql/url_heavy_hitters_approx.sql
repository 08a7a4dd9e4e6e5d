-- URLs with at least 1% of a day's views (exact counts satisfy the allowed error).
WITH k AS (SELECT DISTINCT seq, url, arrival_ts FROM click_events WHERE url IS NOT NULL),
c AS (SELECT make_timestamp((epoch_us(arrival_ts) // 86400000000) * 86400000000) AS day_start, url, count(*) AS views FROM k GROUP BY 1, 2),
d AS (SELECT day_start, sum(views) AS day_views FROM c GROUP BY 1)
SELECT day_start, url, CAST(views AS DOUBLE) AS views_approx FROM c JOIN d USING (day_start) WHERE views >= 0.01 * day_views
