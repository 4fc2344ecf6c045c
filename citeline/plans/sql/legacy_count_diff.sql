-- Rows of (cited, n) that differ between legacy-list counts and edge counts.
WITH l AS (
  SELECT file, line_no, value, strpos(value, chr(9)) AS p FROM cited_by_lines
), k AS (
  SELECT trim(substr(value, 1, p - 1), ' ') AS key,
         list_filter(list_transform(string_split(substr(value, p + 1), ','), lambda x: trim(x, ' ')),
                     lambda x: x <> '') AS items
  FROM l WHERE p > 0
), legacy AS (
  SELECT CAST(key AS BIGINT) AS cited, CAST(sum(len(items)) AS BIGINT) AS n_citations
  FROM k
  WHERE regexp_full_match(key, '[0-9]+') AND try_cast(key AS BIGINT) IS NOT NULL
    AND len(list_filter(items, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0
  GROUP BY 1
), edges AS (
  SELECT cited, CAST(count(*) AS BIGINT) AS n_citations FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited
)
SELECT 'legacy_only' AS side, cited, n_citations FROM (SELECT * FROM legacy EXCEPT SELECT * FROM edges)
UNION ALL
SELECT 'edges_only' AS side, cited, n_citations FROM (SELECT * FROM edges EXCEPT SELECT * FROM legacy)
