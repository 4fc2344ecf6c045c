-- Full outer join of records and citation counts with defaults.
WITH c AS (SELECT cited, CAST(count(*) AS BIGINT) AS n_citations FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited)
SELECT p.patent, replace(p.country, '"', '') AS country, coalesce(c.n_citations, 0) AS n_citations
FROM patent_records AS p LEFT JOIN c ON p.patent = c.cited
UNION ALL
SELECT c.cited AS patent, 'No disponible' AS country, c.n_citations
FROM c WHERE NOT EXISTS (SELECT 1 FROM patent_records AS p WHERE p.patent = c.cited)
