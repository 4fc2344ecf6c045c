-- h-index per assignee: max over patents ranked by count of min(count, rank).
WITH c AS (SELECT cited, count(*) AS n FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited),
m AS (SELECT DISTINCT patent, assignee FROM patent_records WHERE assignee IS NOT NULL),
r AS (
  SELECT m.assignee, coalesce(c.n, 0) AS n,
         row_number() OVER (PARTITION BY m.assignee ORDER BY coalesce(c.n, 0) DESC) AS rk
  FROM m LEFT JOIN c ON m.patent = c.cited
)
SELECT assignee, CAST(count(*) AS BIGINT) AS n_patents, CAST(max(least(n, rk)) AS BIGINT) AS h_index
FROM r GROUP BY assignee
