-- Records per country and year, with the year's rank within its country.
WITH c AS (
  SELECT replace(country, '"', '') AS country, gyear, CAST(count(*) AS BIGINT) AS n_patents
  FROM patent_records GROUP BY 1, 2
)
SELECT country, gyear, n_patents,
       CAST(row_number() OVER (PARTITION BY country ORDER BY gyear) AS INTEGER) AS year_rank
FROM c
