-- Yearly counts with codes replaced by names where the lookup has them.
WITH c AS (
  SELECT replace(country, '"', '') AS country, gyear, CAST(count(*) AS BIGINT) AS n_patents
  FROM patent_records GROUP BY 1, 2
)
SELECT coalesce(n.name, c.country) AS country, c.gyear, c.n_patents
FROM c LEFT JOIN country_names AS n ON c.country = n.country
