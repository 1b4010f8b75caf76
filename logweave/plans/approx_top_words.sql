-- Tokens counted at least 0.0005 of all tokens, with exact counts.
WITH w AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_feed),
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT word, count FROM c WHERE count >= (SELECT count(*) FROM w) * 0.0005
