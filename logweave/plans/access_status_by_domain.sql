-- Requests and bytes per domain and status.
WITH recs AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, decode(value) AS value FROM log_records
),
valid AS (
  SELECT topic, msg_partition, msg_offset, value,
         regexp_extract(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z', ['domain', 'ip', 'ident', 'user', 'time', 'request', 'full_url', 'status', 'bytes', 'referrer', 'user_agent', 'forwarded_for', 'country', 'region_code', 'city']) AS f
  FROM recs
  WHERE regexp_matches(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z')
)
SELECT f.domain AS domain, CASE WHEN regexp_matches(f.status, '^[0-9]+\z') THEN TRY_CAST(f.status AS INTEGER) END AS status, count(*) AS hits,
       CAST(coalesce(sum(CASE WHEN regexp_matches(f.bytes, '^[0-9]+\z') THEN TRY_CAST(f.bytes AS BIGINT) END), 0) AS BIGINT) AS bytes_total
FROM valid
GROUP BY 1, 2
