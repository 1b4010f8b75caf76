-- Dwell per phone and station from entry-exit pairs: an entry pairs with the
-- next event of the same phone and station when that is an exit.
WITH pings AS (
  SELECT f[1] AS phone, CAST(f[2] AS BIGINT) AS time, f[3] AS station, f[4] = '1' AS is_entry
  FROM (SELECT string_split(line, ',') AS f FROM station_pings)
  WHERE len(f) >= 4 AND regexp_matches(f[2], '^-?[0-9]+\z') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
),
nexts AS (
  SELECT phone, station, time, is_entry,
         lead(time) OVER w AS next_time, lead(is_entry) OVER w AS next_is_entry
  FROM pings
  WINDOW w AS (PARTITION BY phone, station ORDER BY time, is_entry DESC)
)
SELECT phone, station,
       CAST(coalesce(sum(CASE WHEN is_entry AND next_is_entry = false THEN next_time - time END), 0) AS BIGINT) AS dwell,
       count(*) FILTER (WHERE is_entry AND next_is_entry = false) AS pairs,
       count(*) - 2 * count(*) FILTER (WHERE is_entry AND next_is_entry = false) AS unpaired
FROM nexts
GROUP BY 1, 2
