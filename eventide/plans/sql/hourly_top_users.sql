-- Three most active users per event-time hour.
WITH k AS (SELECT DISTINCT seq, name, ts_ms FROM click_events WHERE name IS NOT NULL AND ts_ms IS NOT NULL),
c AS (SELECT ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS h, name, count(*) AS visits FROM k GROUP BY 1, 2),
r AS (SELECT h, name, visits, row_number() OVER (PARTITION BY h ORDER BY visits DESC, name) AS rank FROM c)
SELECT h AS hour_start_ms, rank, name, visits FROM r WHERE rank <= 3
