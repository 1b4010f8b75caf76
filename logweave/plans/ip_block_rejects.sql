-- Allocation lines the typed load rejects, with the reason.
WITH b AS (
  SELECT line, f, len(f) AS n,
         regexp_matches(f[3], '^[0-9]+\z') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AS start_ok,
         regexp_matches(f[4], '^[0-9]+\z') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AS end_ok
  FROM (SELECT line, string_split(line, '|') AS f FROM ip_blocks)
)
SELECT line, CASE WHEN n < 10 THEN 'short' WHEN NOT start_ok THEN 'bad_start_ip' ELSE 'bad_end_ip' END AS reason
FROM b
WHERE n < 10 OR NOT start_ok OR NOT end_ok
