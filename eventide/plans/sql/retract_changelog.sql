-- Changelog of every sensor's running level sum.
WITH k AS (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL),
r AS (
  SELECT seq AS o, id, vc AS v,
         sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM k
),
c AS (SELECT o AS __o, 1 AS pos, '+I' AS op, id, s AS vc_sum FROM r WHERE n = 1
UNION ALL SELECT o, 0, '-U', id, s - v FROM r WHERE n > 1 AND v <> 0
UNION ALL SELECT o, 1, '+U', id, s FROM r WHERE n > 1 AND v <> 0)
SELECT __o AS seq, pos, op, id, CAST(vc_sum AS BIGINT) AS vc_sum FROM c
