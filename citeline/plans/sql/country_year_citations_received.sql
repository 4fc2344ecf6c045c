-- Records and citations received per country and year.
WITH c AS (SELECT cited, count(*) AS n FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited)
SELECT replace(p.country, '"', '') AS country, p.gyear, CAST(count(*) AS BIGINT) AS n_patents,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_citations
FROM patent_records AS p LEFT JOIN c ON p.patent = c.cited
GROUP BY 1, 2
