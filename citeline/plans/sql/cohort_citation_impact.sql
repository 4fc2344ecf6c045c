-- Citations of each patent against its category and grant year; ties share the rank of the first.
WITH c AS (SELECT cited, count(*) AS n FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited),
r AS (
  SELECT p.patent, p.cat, p.gyear, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT patent, cat, gyear FROM patent_records) p LEFT JOIN c ON p.patent = c.cited
),
s AS (
  SELECT *, avg(n) OVER (PARTITION BY cat, gyear) AS mean,
         rank() OVER (PARTITION BY cat, gyear ORDER BY n DESC) - 1 AS above,
         count(*) OVER (PARTITION BY cat, gyear) AS size
  FROM r
)
SELECT patent, cat, gyear, CAST(n AS BIGINT) AS n_citations, mean AS cohort_mean,
       CASE WHEN mean > 0 THEN n / mean END AS impact, above / size AS share_above
FROM s
