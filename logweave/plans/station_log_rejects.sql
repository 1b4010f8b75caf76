-- Ping lines the typed load rejects, with the reason.
SELECT line, CASE WHEN len(f) < 4 THEN 'short' ELSE 'bad_time' END AS reason
FROM (SELECT line, string_split(line, ',') AS f FROM station_pings)
WHERE len(f) < 4 OR NOT (regexp_matches(f[2], '^-?[0-9]+\z') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
