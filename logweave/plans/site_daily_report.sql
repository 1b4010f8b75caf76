-- Requests, visitors, sessions and bounces per domain and day at +0800.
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
marked AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER w <= 1800 THEN 0 ELSE 1 END AS starts
  FROM timed WINDOW w AS (PARTITION BY domain, visitor ORDER BY sec)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY domain, visitor ORDER BY sec ROWS UNBOUNDED PRECEDING) AS session,
         min(day) OVER (PARTITION BY domain, visitor) AS first_day
  FROM marked
),
sessions AS (
  SELECT domain, day, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces
  FROM (SELECT domain, visitor, session, min(day) AS day, count(*) AS n FROM numbered GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)
SELECT domain, day, count(*) AS requests, count(DISTINCT visitor) AS visitors,
       count(DISTINCT visitor) FILTER (WHERE day = first_day) AS new_visitors,
       coalesce(any_value(sessions), 0) AS sessions, coalesce(any_value(bounces), 0) AS bounces
FROM numbered LEFT JOIN sessions USING (domain, day)
GROUP BY 1, 2
