-- Every piece of every line with its 0-based position.
SELECT seq, CAST(pos AS INTEGER) AS pos, word
FROM (
  SELECT seq, unnest(generate_series(0, len(parts) - 1)) AS pos, unnest(parts) AS word
  FROM (SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM text_lines)
  WHERE len(parts) > 0
)
