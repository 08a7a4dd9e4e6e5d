-- Messages per broker hour and parse outcome.
WITH p AS (SELECT seq, value, broker_ts, CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM click_messages),
s AS (
  SELECT make_timestamp((epoch_us(broker_ts) // 3600000000) * 3600000000) AS hour_start,
         CASE WHEN value IS NULL THEN 'null'
              WHEN len(parts) < 3 THEN 'short'
              WHEN NOT regexp_full_match(parts[3], '[+-]?[0-9]+') OR TRY_CAST(parts[3] AS BIGINT) IS NULL THEN 'bad_millis'
              ELSE 'valid' END AS status
  FROM p
)
SELECT hour_start, status, count(*) AS messages FROM s GROUP BY ALL
