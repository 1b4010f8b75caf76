-- Distinct phones that entered each station in each hour.
WITH entries AS (
  SELECT DISTINCT f[1] AS phone, CAST(f[2] AS BIGINT) AS time, f[3] AS station
  FROM (SELECT string_split(line, ',') AS f FROM station_pings)
  WHERE len(f) >= 4 AND regexp_matches(f[2], '^-?[0-9]+\z') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND f[4] = '1'
)
SELECT station, time - ((time % 3600) + 3600) % 3600 AS hour_start, count(DISTINCT phone) AS phones
FROM entries
GROUP BY 1, 2
