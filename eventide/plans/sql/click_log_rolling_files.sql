-- Valid clicks as 'name url time' lines with their hourly folder.
WITH p AS (SELECT seq, broker_ts, CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM click_messages),
v AS (
  SELECT seq, broker_ts, parts[1] AS name, parts[2] AS url, TRY_CAST(parts[3] AS BIGINT) AS ts_ms FROM p
  WHERE len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL
)
SELECT seq, strftime(make_timestamp(epoch_us(broker_ts)), '%Y-%m-%d--%H') AS bucket,
       name || url || strftime(make_timestamp((ts_ms - (((ts_ms % 1000) + 1000) % 1000)) * 1000), '%Y-%m-%d %H:%M:%S') AS line
FROM v WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999
