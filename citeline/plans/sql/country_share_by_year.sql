-- Each country's share of a year's records.
WITH c AS (
  SELECT gyear, replace(country, '"', '') AS country, CAST(count(*) AS BIGINT) AS n_patents
  FROM patent_records GROUP BY 1, 2
)
SELECT gyear, country, n_patents,
       CAST(n_patents AS DOUBLE) / CAST(sum(n_patents) OVER (PARTITION BY gyear) AS DOUBLE) AS share
FROM c
