-- Valid lines of the headerless sensor CSV file.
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
)
SELECT line_no, id, ts, vc FROM csv
