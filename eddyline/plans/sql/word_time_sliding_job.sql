-- Accepted 'word time' lines per word over 10 s windows sliding by 5 s, with the last-arrived line's time.
WITH t AS (
  SELECT path, line_no, landed_ts, epoch_ms(landed_ts) AS lms,
         list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
  FROM landed_lines WHERE feed = 'word_time'
), acc AS (
  SELECT path, line_no, landed_ts, lms, toks[1] AS word, TRY_CAST(toks[2] AS BIGINT) AS ms
  FROM t WHERE len(toks) >= 2 AND regexp_full_match(toks[2], '[0-9]+') AND TRY_CAST(toks[2] AS BIGINT) IS NOT NULL
)
, w AS (
  SELECT acc.*, s AS window_start FROM acc,
         unnest([ms - (ms % 5000) - 5000, ms - (ms % 5000)]) AS u(s)
)
SELECT word, window_start, window_end, count, last_time FROM (
  SELECT word, window_start, window_start + 10000 AS window_end, count(*) AS count,
         arg_max(ms, (landed_ts, path, line_no)) AS last_time
  FROM w GROUP BY word, window_start
)
