-- Cited patents with at least 1% of all non-null citation rows, exact counts.
WITH c AS (SELECT cited, count(*) AS n FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited),
     t AS (SELECT count(*) AS total FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL)
SELECT cited, CAST(n AS BIGINT) AS est_citations FROM c, t WHERE n >= 0.01 * total
