-- Token frequencies over all lines.
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_feed)
GROUP BY word
