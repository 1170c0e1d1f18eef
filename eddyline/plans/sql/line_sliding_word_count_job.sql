-- Every chatter token (empty token included) per word and 5 s landing-time window sliding by 1 s.
WITH l AS (
  SELECT epoch_ms(landed_ts) AS lms, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM landed_lines WHERE feed = 'chatter'
), t AS (
  SELECT lms, unnest(CASE WHEN line = '' THEN [''::VARCHAR] WHEN trimmed = '' THEN []::VARCHAR[]
                          ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END) AS word
  FROM l
), w AS (
  SELECT word, s AS window_start FROM t,
         unnest(generate_series(lms - (lms % 1000) - 4000, lms - (lms % 1000), 1000)) AS u(s)
)
SELECT word, window_start, window_start + 5000 AS window_end, count(*) AS count, word || ' : ' || count(*) AS rendered
FROM w GROUP BY word, window_start
