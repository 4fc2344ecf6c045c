-- Records never cited, per year.
WITH c AS (SELECT DISTINCT cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL),
r AS (
  SELECT p.gyear, count(*) AS n_patents, count_if(c.cited IS NULL) AS n_uncited
  FROM patent_records AS p LEFT JOIN c ON p.patent = c.cited GROUP BY p.gyear
)
SELECT gyear, CAST(n_patents AS BIGINT) AS n_patents, CAST(n_uncited AS BIGINT) AS n_uncited,
       CAST(n_uncited AS DOUBLE) / CAST(n_patents AS DOUBLE) AS share_uncited
FROM r
