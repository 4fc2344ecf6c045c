-- Unordered pairs of distinct patents citing each other.
WITH e AS (SELECT DISTINCT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL AND citing <> cited)
SELECT a.citing AS patent_a, a.cited AS patent_b
FROM e AS a JOIN e AS b ON a.citing = b.cited AND a.cited = b.citing
WHERE a.citing < a.cited
