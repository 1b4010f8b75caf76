-- Visits per exact URL and day of the visit stamp.
SELECT CASE WHEN regexp_matches(f[1], '^[0-9]{14}\z') THEN CAST(try_strptime(f[1], '%Y%m%d%H%M%S') AS DATE) END AS day,
       f[2] AS url, count(*) AS hits
FROM (SELECT string_split(line, chr(9)) AS f FROM url_visits)
WHERE len(f) >= 2
GROUP BY 1, 2
