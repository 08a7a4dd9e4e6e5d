-- Every firing of each sensor's 5-second window (2 s delay, 3 s allowed lateness).
WITH p AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM sensor_lines),
vl AS (
  SELECT seq, parts[1] AS id, TRY_CAST(parts[2] AS BIGINT) AS ts, TRY_CAST(parts[3] AS INTEGER) AS vc FROM p
  WHERE len(parts) >= 3
    AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
),
m AS (
  SELECT seq, id, ts * 1000 - (((ts * 1000 % 5000) + 5000) % 5000) AS ws,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM vl
),
r AS (
  SELECT *, CASE WHEN mb IS NULL OR mb < ws + 7000 THEN 'ontime' WHEN mb < ws + 10000 THEN 'refire' ELSE 'side' END AS route
  FROM m
),
o AS (SELECT id, ws, count(*) AS n FROM r WHERE route = 'ontime' GROUP BY id, ws),
rf AS (SELECT id, ws, row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS j FROM r WHERE route = 'refire')
SELECT id, ws AS window_start_ms, ws + 5000 AS window_end_ms, 1 AS firing, n AS readings FROM o
UNION ALL
SELECT rf.id, rf.ws, rf.ws + 5000, j + CASE WHEN coalesce(o.n, 0) > 0 THEN 1 ELSE 0 END, coalesce(o.n, 0) + j
FROM rf LEFT JOIN o ON rf.id = o.id AND rf.ws = o.ws
