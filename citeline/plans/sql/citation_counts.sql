-- In-degree: rows per cited patent, both ends non-null.
SELECT cited, CAST(count(*) AS BIGINT) AS n_citations
FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
GROUP BY cited
