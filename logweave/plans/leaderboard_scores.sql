-- Total score of every member on every board.
WITH cmds AS (SELECT seq, ts, upper(cmd) AS op, key, field, arg FROM kv_commands),
c AS (SELECT key AS board, field AS member, seq, op, arg FROM cmds WHERE starts_with(key, 'board:')),
dels AS (SELECT board, max(seq) AS d FROM c WHERE op = 'DEL' GROUP BY 1),
inc AS (SELECT board, member, seq, TRY_CAST(arg AS DOUBLE) AS delta FROM c
        WHERE op = 'ZINCRBY' AND member IS NOT NULL AND regexp_matches(arg, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z')
          AND isfinite(TRY_CAST(arg AS DOUBLE))),
scores AS (SELECT inc.board, member, sum(delta) AS score FROM inc LEFT JOIN dels ON inc.board = dels.board
           WHERE d IS NULL OR seq > d GROUP BY 1, 2)
SELECT board, member, score FROM scores
