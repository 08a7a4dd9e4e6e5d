-- Each reading at the five-minute steps from it to the next one, for less than an hour.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc != -1 AND ts BETWEEN -62135596800 AND 253402300799),
n AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS next FROM k),
s AS (SELECT id, ts, vc, unnest(range(ts + ((-ts % 300) + 300) % 300, least(coalesce(next, ts + 3600), ts + 3600), 300)) AS step_ts FROM n)
SELECT id, step_ts, vc, step_ts - ts AS age_s FROM s
