-- For each course-site prefix, its three most visited URLs.
SELECT prefix, rank, url, hits
FROM (SELECT p.prefix, h.url, h.hits,
             CAST(row_number() OVER (PARTITION BY p.prefix ORDER BY h.hits DESC, h.url) AS INTEGER) AS rank
      FROM (SELECT url, count(*) AS hits FROM (SELECT string_split(line, chr(9))[2] AS url FROM url_visits WHERE len(string_split(line, chr(9))) >= 2) GROUP BY url) h
      JOIN (SELECT unnest(['http://java.lessonhub.test', 'http://ui.lessonhub.test',
                           'http://h5.lessonhub.test', 'http://bigdata.lessonhub.test']) AS prefix) p
        ON starts_with(h.url, p.prefix))
WHERE rank <= 3
