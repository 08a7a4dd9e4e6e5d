-- Unbroken runs of readings at 30 or above.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts IS NOT NULL AND vc <> -1),
n AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq)
            - row_number() OVER (PARTITION BY id, vc >= 30 ORDER BY ts, seq) AS run
  FROM k
)
SELECT id, list(seq ORDER BY ts, seq)[1] AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(vc) AS peak
FROM n WHERE vc >= 30 GROUP BY id, run
