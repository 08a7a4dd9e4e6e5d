-- One level per sensor and second: the latest live one, or else the latest CSV line.
WITH live AS (
WITH p AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM sensor_lines)
SELECT seq, parts[1] AS id, TRY_CAST(parts[2] AS BIGINT) AS ts, TRY_CAST(parts[3] AS INTEGER) AS vc
FROM p
WHERE len(parts) >= 3
  AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
),
file AS (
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
),
every AS (
  SELECT id, ts, vc, 'readings' AS source, 1 AS live, seq AS position FROM sensor_readings
  UNION ALL SELECT id, ts, vc, 'lines', 1, seq FROM live
  UNION ALL SELECT id, ts, vc, 'csv', 0, line_no FROM file
)
SELECT id, ts, vc, source FROM every WHERE ts IS NOT NULL AND vc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY live DESC, position DESC) = 1
