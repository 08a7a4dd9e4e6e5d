-- Readings with the last placement of their sensor, by site and hour.
WITH k AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts IS NOT NULL AND vc IS NOT NULL AND vc != -1),
p AS (SELECT k.*, arg_max(coalesce(site, '?'), (from_ts, p.seq)) AS placed, arg_max(site IS NULL, (from_ts, p.seq)) AS away
      FROM k JOIN sensor_placements p ON p.id = k.id AND from_ts <= ts GROUP BY ALL),
s AS (SELECT placed AS site, ts - ((ts % 3600) + 3600) % 3600 AS hour_start, id, count(*) AS n, min(vc) AS low, max(vc) AS high, avg(vc) AS mean
      FROM p WHERE NOT away GROUP BY ALL)
SELECT site, hour_start, count(*) AS sensors, sum(n)::BIGINT AS readings, min(low) AS min_level, max(high) AS max_level, avg(mean) AS avg_level
FROM s GROUP BY site, hour_start
