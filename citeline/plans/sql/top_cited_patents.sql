-- The 100 most cited patents, ties broken by patent number.
WITH c AS (
  SELECT cited, CAST(count(*) AS BIGINT) AS n_citations
  FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
  GROUP BY cited
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n_citations DESC, cited) AS INTEGER) AS rank, cited, n_citations
  FROM c
)
SELECT rank, cited, n_citations FROM r WHERE rank <= 100
