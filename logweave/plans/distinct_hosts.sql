-- Hosts of the visit log with their visit counts.
SELECT host, count(*) AS hits
FROM (SELECT nullif(regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), '(?s):.*', ''), '') AS host FROM (SELECT string_split(line, chr(9))[2] AS url FROM url_visits WHERE len(string_split(line, chr(9))) >= 2))
WHERE host IS NOT NULL
GROUP BY host
