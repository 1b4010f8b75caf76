-- Valid access-log records as the seven-column request table, delimiters kept.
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
       '[' || f.time || ']' AS time, '"' || f.request || '"' AS url,
       '"' || f.referrer || '"' AS ref, '"' || f.user_agent || '"' AS ua,
       '"' || f.user_agent || '"' || f.ip AS suuid
FROM valid
