-- 1 - sum of squared shares of cited-record classes per citing patent.
WITH e AS (SELECT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL), k AS (
  SELECT e.citing, b.nclass, count(*) AS k
  FROM e JOIN patent_records AS b ON e.cited = b.patent GROUP BY 1, 2
), s AS (SELECT citing, sum(k) AS n, sum(k * k) AS s FROM k GROUP BY citing)
SELECT citing, CAST(n AS BIGINT) AS n_classified,
       1.0 - CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) AS originality
FROM s
