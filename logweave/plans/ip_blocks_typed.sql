-- Accepted allocation lines as a typed range table.
SELECT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
       f[7] AS province, f[8] AS city, f[10] AS isp
FROM (SELECT string_split(line, '|') AS f FROM ip_blocks)
WHERE len(f) >= 10 AND regexp_matches(f[3], '^[0-9]+\z') AND regexp_matches(f[4], '^[0-9]+\z')
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
