-- Readings and parsed lines merged with the minimum of the two inputs' watermarks.
WITH p AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM sensor_lines),
vl AS (
  SELECT seq, parts[1] AS id, TRY_CAST(parts[2] AS BIGINT) AS ts, TRY_CAST(parts[3] AS INTEGER) AS vc FROM p
  WHERE len(parts) >= 3
    AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
),
u AS (
  SELECT seq, 'readings' AS source, id, ts, vc FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)
  UNION ALL
  SELECT seq, 'lines', id, ts, vc FROM vl
),
k AS (SELECT * FROM u WHERE ts IS NOT NULL),
m AS (
  SELECT *,
    max(CASE WHEN source = 'readings' THEN ts * 1000 END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mr,
    max(CASE WHEN source = 'lines' THEN ts * 1000 END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ml
  FROM k
)
SELECT seq, source, id, ts, vc, CASE WHEN mr IS NOT NULL AND ml IS NOT NULL THEN least(mr, ml) - 1 END AS watermark_ms FROM m
