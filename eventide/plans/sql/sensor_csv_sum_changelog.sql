-- Changelog of sensor wl-00000's running level sum over the CSV table.
WITH c0 AS (SELECT line_no, regexp_replace(line, '\r$', '') AS t FROM sensor_csv),
c1 AS (SELECT line_no, t, string_split(t, ',') AS f FROM c0 WHERE t <> ''),
csv AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(f[1], '".*"') AND length(f[1]) >= 2 THEN substr(f[1], 2, length(f[1]) - 2) ELSE f[1] END AS id,
         TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc
  FROM c1
  WHERE len(f) = 3 AND f[1] <> ''
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
),
r AS (
  SELECT line_no AS o, id, vc AS v,
         sum(vc) OVER (PARTITION BY id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         count(*) OVER (PARTITION BY id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM csv WHERE id = 'wl-00000'
),
c AS (SELECT o AS __o, 1 AS pos, '+I' AS op, id, s AS vc_sum FROM r WHERE n = 1
UNION ALL SELECT o, 0, '-U', id, s - v FROM r WHERE n > 1 AND v <> 0
UNION ALL SELECT o, 1, '+U', id, s FROM r WHERE n > 1 AND v <> 0)
SELECT __o AS line_no, pos, op, id, CAST(vc_sum AS BIGINT) AS vc_sum FROM c
