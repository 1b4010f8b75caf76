-- Every request with each range containing its address (nulls when none).
WITH http AS (
  SELECT line, f[2] AS ip, NULL AS domain, CASE WHEN regexp_matches(f[2], '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z')
           AND CAST(string_split(f[2], '.')[1] AS BIGINT) <= 255 AND CAST(string_split(f[2], '.')[2] AS BIGINT) <= 255
           AND CAST(string_split(f[2], '.')[3] AS BIGINT) <= 255 AND CAST(string_split(f[2], '.')[4] AS BIGINT) <= 255
      THEN CAST(string_split(f[2], '.')[1] AS BIGINT) * 16777216 + CAST(string_split(f[2], '.')[2] AS BIGINT) * 65536
         + CAST(string_split(f[2], '.')[3] AS BIGINT) * 256 + CAST(string_split(f[2], '.')[4] AS BIGINT) END AS ip_num
  FROM (SELECT line, string_split(line, '|') AS f FROM http_requests)
  WHERE len(f) >= 2
),
ranges AS (
  SELECT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip, f[7] AS province
  FROM (SELECT string_split(line, '|') AS f FROM ip_blocks)
  WHERE len(f) >= 7 AND regexp_matches(f[3], '^[0-9]+\z') AND regexp_matches(f[4], '^[0-9]+\z')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)
SELECT h.line, h.ip, h.ip_num, r.start_ip, r.province
FROM http h LEFT JOIN ranges r ON h.ip_num BETWEEN r.start_ip AND r.end_ip
