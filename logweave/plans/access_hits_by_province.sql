-- Valid requests per province of the client address; null when unlocated.
WITH recs AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, decode(value) AS value FROM log_records
),
valid AS (
  SELECT topic, msg_partition, msg_offset, value,
         regexp_extract(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z', ['domain', 'ip', 'ident', 'user', 'time', 'request', 'full_url', 'status', 'bytes', 'referrer', 'user_agent', 'forwarded_for', 'country', 'region_code', 'city']) AS f
  FROM recs
  WHERE regexp_matches(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z')
),
ranges AS (
  SELECT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip, f[7] AS province
  FROM (SELECT string_split(line, '|') AS f FROM ip_blocks)
  WHERE len(f) >= 7 AND regexp_matches(f[3], '^[0-9]+\z') AND regexp_matches(f[4], '^[0-9]+\z')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
),
reqs AS (SELECT CASE WHEN regexp_matches(f.ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z')
           AND CAST(string_split(f.ip, '.')[1] AS BIGINT) <= 255 AND CAST(string_split(f.ip, '.')[2] AS BIGINT) <= 255
           AND CAST(string_split(f.ip, '.')[3] AS BIGINT) <= 255 AND CAST(string_split(f.ip, '.')[4] AS BIGINT) <= 255
      THEN CAST(string_split(f.ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(f.ip, '.')[2] AS BIGINT) * 65536
         + CAST(string_split(f.ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(f.ip, '.')[4] AS BIGINT) END AS ip_num FROM valid)
SELECT r.province AS province, count(*) AS hits
FROM reqs q LEFT JOIN ranges r ON q.ip_num BETWEEN r.start_ip AND r.end_ip
GROUP BY 1
