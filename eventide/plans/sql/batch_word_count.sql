-- Count of every piece between single spaces.
WITH w AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines)
SELECT word, count(*) AS count FROM w GROUP BY word
