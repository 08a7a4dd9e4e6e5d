-- Three users with most visits per URL over the whole input.
WITH k AS (SELECT DISTINCT seq, url, name FROM click_events WHERE url IS NOT NULL AND name IS NOT NULL),
c AS (SELECT url, name, count(*) AS visits FROM k GROUP BY 1, 2),
r AS (SELECT url, name, visits, row_number() OVER (PARTITION BY url ORDER BY visits DESC, name) AS rank FROM c)
SELECT url, rank, name, visits FROM r WHERE rank <= 3
