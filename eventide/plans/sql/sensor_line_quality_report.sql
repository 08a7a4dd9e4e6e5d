-- Raw sensor lines per parse outcome.
WITH p AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM sensor_lines),
s AS (
  SELECT CASE WHEN len(parts) < 3 THEN 'short'
              WHEN NOT regexp_full_match(parts[2], '[+-]?[0-9]+') OR TRY_CAST(parts[2] AS BIGINT) IS NULL THEN 'bad_ts'
              WHEN NOT regexp_full_match(parts[3], '[+-]?[0-9]+') OR TRY_CAST(parts[3] AS INTEGER) IS NULL THEN 'bad_level'
              ELSE 'valid' END AS status
  FROM p
)
SELECT status, count(*) AS lines FROM s GROUP BY status
