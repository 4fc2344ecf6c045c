-- Exact distinct citing patents per cited patent (the estimate's target).
SELECT cited, CAST(count(DISTINCT citing) AS BIGINT) AS n_citers_approx
FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
GROUP BY cited
