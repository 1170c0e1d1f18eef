-- Accepted 'word time' lines counted per word and 1 s event-time window.
WITH t AS (
  SELECT path, line_no, landed_ts, epoch_ms(landed_ts) AS lms,
         list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
  FROM landed_lines WHERE feed = 'word_time'
), acc AS (
  SELECT path, line_no, landed_ts, lms, toks[1] AS word, TRY_CAST(toks[2] AS BIGINT) AS ms
  FROM t WHERE len(toks) >= 2 AND regexp_full_match(toks[2], '[0-9]+') AND TRY_CAST(toks[2] AS BIGINT) IS NOT NULL
)
SELECT word, ms - (ms % 1000) AS window_start, ms - (ms % 1000) + 1000 AS window_end, count(*) AS count
FROM acc GROUP BY ALL
