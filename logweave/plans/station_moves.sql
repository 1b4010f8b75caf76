-- Entries directly followed by one of the same phone at another station.
WITH entries AS (
  SELECT DISTINCT f[1] AS phone, CAST(f[2] AS BIGINT) AS time, f[3] AS station
  FROM (SELECT string_split(line, ',') AS f FROM station_pings)
  WHERE len(f) >= 4 AND regexp_matches(f[2], '^-?[0-9]+\z') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND f[4] = '1'
)
SELECT station AS from_station, next AS to_station, count(*) AS moves, count(DISTINCT phone) AS phones
FROM (SELECT *, lead(station) OVER (PARTITION BY phone ORDER BY time, station) AS next FROM entries)
WHERE station <> next
GROUP BY 1, 2
