-- Citations between countries over all record pairings.
WITH e AS (SELECT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL)
SELECT replace(a.country, '"', '') AS citing_country, replace(b.country, '"', '') AS cited_country,
       CAST(count(*) AS BIGINT) AS n_citations
FROM e JOIN patent_records AS a ON e.citing = a.patent JOIN patent_records AS b ON e.cited = b.patent
GROUP BY 1, 2
