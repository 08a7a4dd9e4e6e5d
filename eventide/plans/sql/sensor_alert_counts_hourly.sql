-- Level-jump alerts per sensor and event hour from the typed readings.
WITH RECURSIVE k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT id, seq, ts, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM k),
f(id, rn, ts, base, alert) AS (
  SELECT id, rn, ts, vc, false FROM r WHERE rn = 1
  UNION ALL
  SELECT r.id, r.rn, r.ts,
         CASE WHEN abs(CAST(r.vc AS BIGINT) - f.base) >= 10 THEN f.base ELSE r.vc END,
         abs(CAST(r.vc AS BIGINT) - f.base) >= 10
  FROM f JOIN r ON r.id = f.id AND r.rn = f.rn + 1
)
SELECT id, ts * 1000 - (((ts * 1000 % 3600000) + 3600000) % 3600000) AS hour_start_ms, count(*) AS alerts
FROM f WHERE alert GROUP BY 1, 2
