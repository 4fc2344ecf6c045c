-- Records of cited patents with their counts.
WITH c AS (SELECT cited, CAST(count(*) AS BIGINT) AS n_citations FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited)
SELECT p.patent, replace(p.country, '"', '') AS country, p.gyear, c.n_citations
FROM patent_records AS p JOIN c ON p.patent = c.cited
