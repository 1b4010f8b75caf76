-- Valid access-log records parsed into thirteen typed fields.
WITH recs AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, decode(value) AS value FROM log_records
),
valid AS (
  SELECT topic, msg_partition, msg_offset, value,
         regexp_extract(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z', ['domain', 'ip', 'ident', 'user', 'time', 'request', 'full_url', 'status', 'bytes', 'referrer', 'user_agent', 'forwarded_for', 'country', 'region_code', 'city']) AS f
  FROM recs
  WHERE regexp_matches(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z')
)
SELECT topic, msg_partition, msg_offset, f.domain AS domain, f.ip AS ip,
       try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z') AS ts,
       f.request AS request, f.full_url AS full_url,
       CASE WHEN regexp_matches(f.status, '^[0-9]+\z') THEN TRY_CAST(f.status AS INTEGER) END AS status, CASE WHEN regexp_matches(f.bytes, '^[0-9]+\z') THEN TRY_CAST(f.bytes AS BIGINT) END AS bytes,
       f.referrer AS referrer, f.user_agent AS user_agent, f.forwarded_for AS forwarded_for,
       f.country AS country, f.region_code AS region_code, f.city AS city
FROM valid
