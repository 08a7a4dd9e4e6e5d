-- Pauses between the distinct times of each sensor.
WITH k AS (SELECT DISTINCT id, ts FROM sensor_readings WHERE ts BETWEEN -62135596800 AND 253402300799),
p AS (SELECT id, ts, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS before FROM k)
SELECT id, max(ts) AS last_ts, (SELECT max(ts) FROM k) - max(ts) AS silent_s, quantile_disc(ts - before, 0.5) AS usual_pause_s,
       max(ts - before) AS longest_pause_s, arg_min(before, (before - ts, before)) FILTER (before IS NOT NULL) AS pause_start
FROM p GROUP BY id
