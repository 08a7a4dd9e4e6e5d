-- Level-jump alerts against the last non-alerting level, per sensor in seq order.
WITH RECURSIVE p AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM sensor_lines),
vl AS (
  SELECT seq, parts[1] AS id, TRY_CAST(parts[2] AS BIGINT) AS ts, TRY_CAST(parts[3] AS INTEGER) AS vc FROM p
  WHERE len(parts) >= 3
    AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
),
r AS (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM vl),
f(id, rn, seq, vc, prev_base, base, alert) AS (
  SELECT id, rn, seq, vc, NULL::INTEGER, vc, false FROM r WHERE rn = 1
  UNION ALL
  SELECT r.id, r.rn, r.seq, r.vc, f.base,
         CASE WHEN abs(CAST(r.vc AS BIGINT) - f.base) >= 10 THEN f.base ELSE r.vc END,
         abs(CAST(r.vc AS BIGINT) - f.base) >= 10
  FROM f JOIN r ON r.id = f.id AND r.rn = f.rn + 1
)
SELECT seq, id, vc, prev_base AS baseline FROM f WHERE alert
