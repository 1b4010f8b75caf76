-- One row per space-separated token with its 0-based position.
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS word
FROM (SELECT seq, toks, generate_subscripts(toks, 1) AS pos
      FROM (SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_feed))
