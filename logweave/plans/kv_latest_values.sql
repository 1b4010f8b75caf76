-- Current value of every key.
WITH cmds AS (SELECT seq, ts, upper(cmd) AS op, key, field, arg FROM kv_commands),
latest AS (
  SELECT key, arg AS value, seq
  FROM (SELECT key, op, arg, seq, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
        FROM cmds WHERE op IN ('SET', 'DEL') AND key IS NOT NULL)
  WHERE rn = 1 AND op = 'SET'
)
SELECT key, value, seq FROM latest
