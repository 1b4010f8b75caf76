-- Every visit with the host of its URL.
SELECT url, nullif(regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), '(?s):.*', ''), '') AS host
FROM (SELECT string_split(line, chr(9))[2] AS url FROM url_visits WHERE len(string_split(line, chr(9))) >= 2)
