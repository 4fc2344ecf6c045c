-- Item counts of valid legacy list lines 'cited TAB a,b,c'.
WITH l AS (
  SELECT file, line_no, value, strpos(value, chr(9)) AS p FROM cited_by_lines
), k AS (
  SELECT file, line_no, trim(substr(value, 1, p - 1), ' ') AS key,
         list_filter(list_transform(string_split(substr(value, p + 1), ','), lambda x: trim(x, ' ')),
                     lambda x: x <> '') AS items
  FROM l WHERE p > 0
)
SELECT file, line_no, CAST(key AS BIGINT) AS cited, CAST(len(items) AS BIGINT) AS n_items
FROM k
WHERE regexp_full_match(key, '[0-9]+') AND try_cast(key AS BIGINT) IS NOT NULL
  AND len(list_filter(items, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0
