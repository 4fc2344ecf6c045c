-- Citations per gap between citing and cited grant years.
WITH e AS (SELECT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL)
SELECT CAST(a.gyear - b.gyear AS INTEGER) AS lag_years, CAST(count(*) AS BIGINT) AS n_citations
FROM e JOIN patent_records AS a ON e.citing = a.patent JOIN patent_records AS b ON e.cited = b.patent
GROUP BY 1
