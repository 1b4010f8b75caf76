-- Visitors of a domain by first day and days until another visit.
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
firsts AS (SELECT domain, visitor, min(day) AS first_day FROM timed GROUP BY 1, 2)
SELECT domain, first_day, CAST(day - first_day AS INTEGER) AS days_later, count(DISTINCT visitor) AS visitors
FROM timed JOIN firsts USING (domain, visitor)
GROUP BY 1, 2, 3
