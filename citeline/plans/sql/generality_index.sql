-- 1 - sum of squared shares of citing-record classes per cited patent.
WITH e AS (SELECT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL), k AS (
  SELECT e.cited, a.nclass, count(*) AS k
  FROM e JOIN patent_records AS a ON e.citing = a.patent GROUP BY 1, 2
), s AS (SELECT cited, sum(k) AS n, sum(k * k) AS s FROM k GROUP BY cited)
SELECT cited, CAST(n AS BIGINT) AS n_classified,
       1.0 - CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) AS generality
FROM s
