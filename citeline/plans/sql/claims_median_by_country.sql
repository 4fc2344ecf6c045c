-- Lower median of kept claims per country.
WITH k AS (
  SELECT *, replace(country, '"', '') AS code,
         trim(claims, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM patent_records
), v AS (
  SELECT *, CASE WHEN claims IS NULL OR t = '' THEN CAST(0 AS BIGINT)
                 WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS BIGINT) END AS cl
  FROM k
), r AS (
  SELECT code AS country, cl,
         row_number() OVER (PARTITION BY code ORDER BY cl) AS rn,
         count(*) OVER (PARTITION BY code) AS n
  FROM v WHERE cl IS NOT NULL
)
SELECT country, CAST(n AS BIGINT) AS n, cl AS median_claims FROM r WHERE rn = (n + 1) // 2
