-- Occurrences of each non-empty chatter token.
WITH l AS (
  SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM landed_lines WHERE feed = 'chatter'
), t AS (
  SELECT unnest(CASE WHEN trimmed = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END) AS word
  FROM l
)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
