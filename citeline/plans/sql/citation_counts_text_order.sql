-- Counts with their 0-based rank in the text order of the patent number.
WITH c AS (
  SELECT cited, CAST(count(*) AS BIGINT) AS n_citations
  FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
  GROUP BY cited
)
SELECT cited, n_citations,
       CAST(row_number() OVER (ORDER BY CAST(cited AS VARCHAR)) - 1 AS BIGINT) AS position
FROM c
