-- Running count of each word in order of line seq and position.
WITH w AS (SELECT seq, unnest(generate_series(0, len(parts) - 1)) AS pos, unnest(parts) AS word
           FROM (SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM text_lines) WHERE len(parts) > 0)
SELECT seq, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM w
