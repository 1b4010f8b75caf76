-- Visits per exact URL text of the tab-separated visit log.
SELECT url, count(*) AS hits
FROM (SELECT string_split(line, chr(9))[2] AS url FROM url_visits WHERE len(string_split(line, chr(9))) >= 2)
GROUP BY url
