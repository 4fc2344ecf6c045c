-- Cited numbers without any record.
SELECT cited, CAST(count(*) AS BIGINT) AS n_citations
FROM cite_edges AS cited_edges_alias WHERE citing IS NOT NULL AND cited IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patent_records AS p WHERE p.patent = cited_edges_alias.cited)
GROUP BY cited
