-- Each host's three most visited URLs, ties by URL.
SELECT host, rank, url, hits
FROM (SELECT host, url, hits,
             CAST(row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS INTEGER) AS rank
      FROM (SELECT url, hits, nullif(regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), '(?s):.*', ''), '') AS host FROM (SELECT url, count(*) AS hits FROM (SELECT string_split(line, chr(9))[2] AS url FROM url_visits WHERE len(string_split(line, chr(9))) >= 2) GROUP BY url))
      WHERE host IS NOT NULL)
WHERE rank <= 3
