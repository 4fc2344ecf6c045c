-- Stored counts plus the number of new distinct valid delivery pairs per cited patent.
WITH d AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS parts
  FROM cite_delivery_lines WHERE line_no <> 1
), t AS (
  SELECT len(parts) AS nf, trim(parts[1], ' ') AS a, trim(parts[2], ' ') AS b FROM d
), u AS (
  SELECT nf,
         CASE WHEN length(a) >= 2 AND starts_with(a, '"') AND ends_with(a, '"') THEN substr(a, 2, length(a) - 2) ELSE a END AS a,
         CASE WHEN length(b) >= 2 AND starts_with(b, '"') AND ends_with(b, '"') THEN substr(b, 2, length(b) - 2) ELSE b END AS b
  FROM t
), v AS (
  SELECT nf,
         CASE WHEN regexp_full_match(a, '[0-9]+') THEN try_cast(a AS BIGINT) END AS citing,
         CASE WHEN regexp_full_match(b, '[0-9]+') THEN try_cast(b AS BIGINT) END AS cited
  FROM u
), new AS (
  SELECT DISTINCT citing, cited FROM v WHERE nf = 2 AND citing >= 1 AND cited >= 1
  EXCEPT
  SELECT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
), inc AS (
  SELECT cited, count(*) AS n FROM new GROUP BY cited
), base AS (
  SELECT cited, count(*) AS n FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited
)
SELECT coalesce(base.cited, inc.cited) AS cited, CAST(coalesce(base.n, 0) + coalesce(inc.n, 0) AS BIGINT) AS n_citations
FROM base FULL OUTER JOIN inc ON base.cited = inc.cited
