-- Current quantity of every item in every cart.
WITH cmds AS (SELECT seq, ts, upper(cmd) AS op, key, field, arg FROM kv_commands),
c AS (SELECT key AS cart, field AS item, seq, op, arg FROM cmds WHERE starts_with(key, 'cart:')),
items AS (SELECT DISTINCT cart, item FROM c WHERE item IS NOT NULL AND op IN ('HSET', 'HDEL', 'HINCRBY')),
resets AS (
  SELECT cart, item, seq, op, arg FROM c WHERE op IN ('HSET', 'HDEL') AND item IS NOT NULL
  UNION ALL
  SELECT i.cart, i.item, d.seq, 'DEL', NULL FROM c d JOIN items i ON d.cart = i.cart WHERE d.op = 'DEL'
),
last_reset AS (SELECT cart, item, max(seq) AS rseq, arg_max(op, seq) AS rop, arg_max(arg, seq) AS rarg
               FROM resets GROUP BY 1, 2),
incr AS (SELECT cart, item, seq, CAST(arg AS BIGINT) AS n FROM c
         WHERE op = 'HINCRBY' AND item IS NOT NULL AND (regexp_matches(arg, '^-?[0-9]+\z') AND TRY_CAST(arg AS BIGINT) IS NOT NULL)),
folded AS (
  SELECT i.cart, i.item, r.rop, r.rarg,
         (SELECT sum(x.n) FROM incr x WHERE x.cart = i.cart AND x.item = i.item
            AND (r.rseq IS NULL OR x.seq > r.rseq)) AS added,
         (SELECT count(*) FROM incr x WHERE x.cart = i.cart AND x.item = i.item
            AND (r.rseq IS NULL OR x.seq > r.rseq)) AS n_incr
  FROM items i LEFT JOIN last_reset r ON r.cart = i.cart AND r.item = i.item
),
contents AS (
  SELECT cart, item,
         CAST(CASE WHEN rop = 'HSET' THEN
                CASE WHEN (regexp_matches(rarg, '^-?[0-9]+\z') AND TRY_CAST(rarg AS BIGINT) IS NOT NULL) THEN CAST(rarg AS BIGINT) + coalesce(added, 0) END
              ELSE added END AS BIGINT) AS qty
  FROM folded
  WHERE coalesce(rop = 'HSET', false) OR n_incr > 0
)
SELECT cart, item, qty FROM contents
