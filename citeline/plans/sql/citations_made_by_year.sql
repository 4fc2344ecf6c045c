-- Citations made per citing year and those to numbers without a record.
WITH e AS (SELECT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL)
SELECT a.gyear, CAST(count(*) AS BIGINT) AS n_citations,
       CAST(count_if(NOT EXISTS (SELECT 1 FROM patent_records AS b WHERE b.patent = e.cited)) AS BIGINT) AS n_unrecorded
FROM e JOIN patent_records AS a ON e.citing = a.patent
GROUP BY a.gyear
