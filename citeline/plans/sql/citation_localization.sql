-- Per cited country: citations, those from home, and those expected from technology and year alone.
WITH r AS (
  SELECT patent, subcat, gyear, replace(country, '"', '') AS country FROM patent_records
), share AS (
  SELECT subcat, gyear, country, count(*) / sum(count(*)) OVER (PARTITION BY subcat, gyear) AS share
  FROM r GROUP BY subcat, gyear, country
), pairs AS (
  SELECT b.country, a.country = b.country AS home, coalesce(s.share, 0) AS share
  FROM cite_edges e JOIN r a ON a.patent = e.citing JOIN r b ON b.patent = e.cited
  LEFT JOIN share s ON s.subcat = a.subcat AND s.gyear = a.gyear AND s.country = b.country
)
SELECT country, count(*) AS n_citations, count(*) FILTER (home) AS n_domestic, sum(share) AS n_expected,
       CASE WHEN sum(share) > 0 THEN count(*) FILTER (home) / sum(share) END AS localization
FROM pairs GROUP BY country
