-- After each counted click, the (user, visits) record with most visits so far; latest seq wins ties.
WITH k AS (SELECT DISTINCT seq, name FROM click_events WHERE name IS NOT NULL AND name <> 'sisi'),
c AS (
  SELECT seq, name,
         count(*) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visits
  FROM k
)
SELECT seq,
       arg_max(name, visits * 100000000000 + seq) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS leader,
       max(visits) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visits
FROM c
