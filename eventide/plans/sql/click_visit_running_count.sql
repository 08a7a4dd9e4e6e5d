-- Running visit count per user in seq order, user 'sisi' excluded.
WITH k AS (SELECT DISTINCT seq, name FROM click_events WHERE name IS NOT NULL AND name <> 'sisi')
SELECT seq, name,
       count(*) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visits
FROM k
