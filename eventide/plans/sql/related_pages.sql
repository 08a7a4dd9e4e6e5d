-- Pages by the share of visitors that they have in common.
WITH d AS (SELECT DISTINCT name, url FROM click_events WHERE name IS NOT NULL AND url IS NOT NULL),
u AS (SELECT url, count(*) AS users FROM d GROUP BY url),
s AS (SELECT a.url, b.url AS related_url, count(*) AS shared FROM d a JOIN d b USING (name) WHERE a.url != b.url GROUP BY ALL),
r AS (SELECT s.url, related_url, shared, shared / (a.users + b.users - shared) AS similarity
      FROM s JOIN u a ON a.url = s.url JOIN u b ON b.url = related_url)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY similarity DESC, related_url)::INT AS rank, related_url, shared, similarity
FROM r QUALIFY rank <= 10
