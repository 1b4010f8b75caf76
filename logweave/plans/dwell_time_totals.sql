-- Dwell per phone and station: exit times minus entry times.
WITH pings AS (
  SELECT f[1] AS phone, CAST(f[2] AS BIGINT) AS time, f[3] AS station, f[4] AS event_type
  FROM (SELECT string_split(line, ',') AS f FROM station_pings)
  WHERE len(f) >= 4 AND regexp_matches(f[2], '^-?[0-9]+\z') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
),
totals AS (
  SELECT phone, station,
         sum(CASE WHEN event_type = '1' THEN -time ELSE time END) AS dwell,
         count(*) FILTER (WHERE event_type = '1') AS entries,
         count(*) FILTER (WHERE event_type <> '1') AS exits
  FROM pings GROUP BY 1, 2
),
stations AS (
  SELECT f[1] AS station, nullif(f[2], '') AS x, nullif(f[3], '') AS y
  FROM (SELECT string_split(line, ',') AS f FROM base_stations)
  WHERE len(f) >= 3
)
SELECT phone, station, dwell, entries, exits, entries = exits AS balanced FROM totals
