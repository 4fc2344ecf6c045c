-- Per country: name from the lookup (else the code) and 'year->n' items ascending.
WITH c AS (
  SELECT replace(country, '"', '') AS country, gyear, count(*) AS n FROM patent_records GROUP BY 1, 2
), t AS (
  SELECT country, string_agg(CAST(gyear AS VARCHAR) || '->' || CAST(n AS VARCHAR), ';' ORDER BY gyear) AS timeline
  FROM c GROUP BY country
)
SELECT t.country, coalesce(n.name, t.country) AS name, t.timeline
FROM t LEFT JOIN country_names AS n ON t.country = n.country
