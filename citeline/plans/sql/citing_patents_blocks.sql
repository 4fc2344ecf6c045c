-- Distinct citing numbers of every cited patent in blocks of 100,000 numbers, with their row counts.
SELECT cited, CAST(floor(citing / 100000) AS BIGINT) AS block,
       list(citing ORDER BY citing) AS citing_list, list(n ORDER BY citing) AS row_counts
FROM (SELECT cited, citing, count(*) AS n FROM cite_edges
      WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited, citing)
GROUP BY ALL
