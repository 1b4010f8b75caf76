-- Every request line with its client address and the address's number.
WITH http AS (
  SELECT line, f[2] AS ip, NULL AS domain, CASE WHEN regexp_matches(f[2], '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z')
           AND CAST(string_split(f[2], '.')[1] AS BIGINT) <= 255 AND CAST(string_split(f[2], '.')[2] AS BIGINT) <= 255
           AND CAST(string_split(f[2], '.')[3] AS BIGINT) <= 255 AND CAST(string_split(f[2], '.')[4] AS BIGINT) <= 255
      THEN CAST(string_split(f[2], '.')[1] AS BIGINT) * 16777216 + CAST(string_split(f[2], '.')[2] AS BIGINT) * 65536
         + CAST(string_split(f[2], '.')[3] AS BIGINT) * 256 + CAST(string_split(f[2], '.')[4] AS BIGINT) END AS ip_num
  FROM (SELECT line, string_split(line, '|') AS f FROM http_requests)
  WHERE len(f) >= 2
)
SELECT line, ip, ip_num FROM http
