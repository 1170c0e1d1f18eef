-- Count windows per key in arrival order: pairs (every 2nd row) and 4 rows every 3rd row.
WITH l AS (
  SELECT path, line_no, landed_ts, epoch_ms(landed_ts) AS lms, line,
         regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM landed_lines WHERE feed = 'amount_key'
), t AS (
  SELECT *, CASE WHEN line = '' THEN [''::VARCHAR] WHEN trimmed = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END AS toks
  FROM l
), acc AS (
  SELECT path, line_no, landed_ts, lms, TRY_CAST(toks[1] AS BIGINT) AS amount, toks[2] AS key
  FROM t WHERE len(toks) >= 2 AND regexp_full_match(toks[1], '-?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
)
, n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY landed_ts, path, line_no) AS n FROM acc),
w AS (
  SELECT key, n,
         sum(amount) OVER (PARTITION BY key ORDER BY n ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS s2,
         sum(amount) OVER (PARTITION BY key ORDER BY n ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s4
  FROM n
)
SELECT 'count2' AS kind, key, n AS end_n, CAST(s2 AS BIGINT) AS amount_sum FROM w WHERE n % 2 = 0
UNION ALL
SELECT 'count4by3' AS kind, key, n AS end_n, CAST(s4 AS BIGINT) AS amount_sum FROM w WHERE n % 3 = 0
