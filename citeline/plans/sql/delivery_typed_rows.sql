-- Delivery lines read as two nullable integer columns.
WITH d AS (
  SELECT file, line_no, string_split(value, ',') AS parts
  FROM cite_delivery_lines
  WHERE line_no <> 1 AND NOT regexp_full_match(value, '[ \t\n\r\f\x0B]*')
), t AS (
  SELECT file, line_no,
         regexp_replace(parts[1], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS a,
         regexp_replace(parts[2], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS b
  FROM d
), u AS (
  SELECT file, line_no,
         CASE WHEN length(a) >= 2 AND starts_with(a, '"') AND ends_with(a, '"') THEN substr(a, 2, length(a) - 2) ELSE a END AS a,
         CASE WHEN length(b) >= 2 AND starts_with(b, '"') AND ends_with(b, '"') THEN substr(b, 2, length(b) - 2) ELSE b END AS b
  FROM t
)
SELECT file, line_no,
       CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN try_cast(a AS BIGINT) END AS citing,
       CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN try_cast(b AS BIGINT) END AS cited
FROM u
