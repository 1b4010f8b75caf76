-- The three most visited URLs, ties by URL.
SELECT rank, url, hits
FROM (SELECT url, hits, CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS rank
      FROM (SELECT url, count(*) AS hits FROM (SELECT string_split(line, chr(9))[2] AS url FROM url_visits WHERE len(string_split(line, chr(9))) >= 2) GROUP BY url))
WHERE rank <= 3
