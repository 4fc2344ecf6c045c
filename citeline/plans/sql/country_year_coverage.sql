-- Countries with fewer than 5 distinct years, and with 5 or more.
WITH y AS (
  SELECT replace(country, '"', '') AS country, count(DISTINCT gyear) AS y FROM patent_records GROUP BY 1
)
SELECT CAST(count_if(y < 5) AS BIGINT) AS n_below, CAST(count_if(y >= 5) AS BIGINT) AS n_at_least FROM y
