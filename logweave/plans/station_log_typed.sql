-- Accepted ping lines with typed fields.
WITH pings AS (
  SELECT f[1] AS phone, CAST(f[2] AS BIGINT) AS time, f[3] AS station, f[4] AS event_type
  FROM (SELECT string_split(line, ',') AS f FROM station_pings)
  WHERE len(f) >= 4 AND regexp_matches(f[2], '^-?[0-9]+\z') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
)
SELECT phone, time, station, event_type FROM pings
