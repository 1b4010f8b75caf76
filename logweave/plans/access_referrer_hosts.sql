-- The five hosts referring most valid requests to each domain.
WITH valid AS (
  SELECT regexp_extract(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z', ['domain', 'ip', 'ident', 'user', 'time', 'request', 'full_url', 'status', 'bytes', 'referrer', 'user_agent', 'forwarded_for', 'country', 'region_code', 'city']) AS f
  FROM (SELECT DISTINCT topic, msg_partition, msg_offset, decode(value) AS value FROM log_records)
  WHERE regexp_matches(value, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]+)\] "([^"]+)" "([^"]+)" ([^ ]+) ([^ ]+) "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)" "([^"]+)"\z')
),
hosts AS (
  SELECT f.domain AS domain, nullif(regexp_replace(regexp_replace(regexp_extract(f.referrer, '://([^/?#]*)', 1), '^.*@', ''), '(?s):.*', ''), '') AS referrer_host, count(*) AS hits
  FROM valid GROUP BY 1, 2
)
SELECT domain, rank, referrer_host, hits
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY domain ORDER BY hits DESC, referrer_host) AS INTEGER) AS rank
      FROM hosts WHERE referrer_host IS NOT NULL)
WHERE rank <= 5
