-- Latest valid click per user rendered as an event string.
WITH p AS (SELECT seq, CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM click_messages),
v AS (
  SELECT seq, parts[1] AS name, parts[2] AS url, TRY_CAST(parts[3] AS BIGINT) AS ts_ms FROM p
  WHERE len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL
),
l AS (
  SELECT name, arg_max(url, seq) AS url, arg_max(ts_ms, seq) AS ts_ms FROM v
  WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999 GROUP BY name
)
SELECT name AS key,
       'Event{name=''' || name || ''', url=''' || url || ''', timeStamp='
       || strftime(make_timestamp((ts_ms - (((ts_ms % 1000) + 1000) % 1000)) * 1000), '%Y-%m-%d %H:%M:%S') || '.'
       || regexp_replace(lpad(CAST((((ts_ms % 1000) + 1000) % 1000) AS VARCHAR), 3, '0'), '0{1,2}$', '') || '}' AS value
FROM l
