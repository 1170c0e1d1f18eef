-- Accepted 'word time' lines per word over 12 h landing-time windows sliding by 1 h.
WITH t AS (
  SELECT path, line_no, landed_ts, epoch_ms(landed_ts) AS lms,
         list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
  FROM landed_lines WHERE feed = 'word_time'
), acc AS (
  SELECT path, line_no, landed_ts, lms, toks[1] AS word, TRY_CAST(toks[2] AS BIGINT) AS ms
  FROM t WHERE len(toks) >= 2 AND regexp_full_match(toks[2], '[0-9]+') AND TRY_CAST(toks[2] AS BIGINT) IS NOT NULL
)
, w AS (
  SELECT word, s AS window_start FROM acc,
         unnest(generate_series(lms - (lms % 3600000) - 11 * 3600000, lms - (lms % 3600000), 3600000)) AS u(s)
)
SELECT word, window_start, window_start + 43200000 AS window_end, count(*) AS count FROM w GROUP BY ALL
