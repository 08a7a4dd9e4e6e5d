-- Typed readings from raw lines 'id seconds level'.
WITH p AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM sensor_lines)
SELECT seq, parts[1] AS id, TRY_CAST(parts[2] AS BIGINT) AS ts, TRY_CAST(parts[3] AS INTEGER) AS vc
FROM p
WHERE len(parts) >= 3
  AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
