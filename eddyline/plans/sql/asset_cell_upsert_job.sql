-- Latest write of each (row_key, family, qualifier) cell.
WITH w AS (
  SELECT seq, row_key, string_split(line, ',') AS f FROM asset_moves WHERE line IS NOT NULL AND line <> ''
), acc AS (SELECT seq, row_key, f[1] AS type, f[2] AS area, f[3] AS sku FROM w WHERE len(f) >= 3),
cells AS (
  SELECT row_key, '' AS family, q AS qualifier, arg_max(v, seq) AS value, max(seq) AS seq
  FROM (SELECT row_key, seq, unnest(['type', 'area', 'sku']) AS q, unnest([type, area, sku]) AS v FROM acc)
  GROUP BY row_key, q
)
SELECT * FROM cells
