-- Records of cited patents: count, year and country.
WITH c AS (SELECT cited, CAST(count(*) AS BIGINT) AS n_citations FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited)
SELECT p.patent AS cited, c.n_citations AS cites, p.gyear AS year, replace(p.country, '"', '') AS country
FROM patent_records AS p JOIN c ON p.patent = c.cited
