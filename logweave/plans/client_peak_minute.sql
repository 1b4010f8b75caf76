-- The fullest 60 seconds of every client address, from one of its requests on.
WITH recs AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, decode(value) AS value FROM log_records
),
valid AS (
  SELECT topic, msg_partition, msg_offset, value,
         regexp_extract(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z', ['domain', 'ip', 'ident', 'user', 'time', 'request', 'full_url', 'status', 'bytes', 'referrer', 'user_agent', 'forwarded_for', 'country', 'region_code', 'city']) AS f
  FROM recs
  WHERE regexp_matches(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z')
),
timed AS (
  SELECT f.domain AS domain, f.ip AS ip, '"' || f.user_agent || '"' || f.ip AS visitor, sec,
         CAST(to_timestamp(sec + 28800) AS DATE) AS day
  FROM (SELECT f, CAST(epoch(try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) AS sec FROM valid)
  WHERE sec IS NOT NULL
),
windows AS (
  SELECT ip, sec, count(*) OVER (PARTITION BY ip ORDER BY sec RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n
  FROM timed
)
SELECT ip, count(*) AS hits, max(n) AS peak_hits, to_timestamp(arg_min(sec, (-n, sec))) AS peak_start
FROM windows
GROUP BY ip
