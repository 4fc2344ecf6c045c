-- Delivery data lines that fail validation, unchanged.
WITH d AS (
  SELECT file, line_no, value, string_split(regexp_replace(value, '\r$', ''), ',') AS parts
  FROM cite_delivery_lines WHERE line_no <> 1
), t AS (
  SELECT file, line_no, value, len(parts) AS nf,
         trim(parts[1], ' ') AS a, trim(parts[2], ' ') AS b
  FROM d
), u AS (
  SELECT file, line_no, value, nf,
         CASE WHEN length(a) >= 2 AND starts_with(a, '"') AND ends_with(a, '"') THEN substr(a, 2, length(a) - 2) ELSE a END AS a,
         CASE WHEN length(b) >= 2 AND starts_with(b, '"') AND ends_with(b, '"') THEN substr(b, 2, length(b) - 2) ELSE b END AS b
  FROM t
), v AS (
  SELECT file, line_no, value,
         CASE WHEN regexp_full_match(a, '[0-9]+') THEN try_cast(a AS BIGINT) END AS citing,
         CASE WHEN regexp_full_match(b, '[0-9]+') THEN try_cast(b AS BIGINT) END AS cited,
         nf
  FROM u
), checked AS (
  SELECT file, line_no, value, citing, cited,
         coalesce(nf = 2 AND citing >= 1 AND cited >= 1, false) AS valid
  FROM v
)
SELECT file, line_no, value FROM checked WHERE NOT valid
