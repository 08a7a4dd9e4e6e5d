-- Typed clicks from messages 'name url millis' (Java-style split at single spaces).
WITH p AS (SELECT seq, CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM click_messages)
SELECT seq, parts[1] AS name, parts[2] AS url, TRY_CAST(parts[3] AS BIGINT) AS ts_ms
FROM p
WHERE len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL
