-- Floored mean claims per country; blanks are 0, junk rows dropped.
WITH k AS (
  SELECT *, replace(country, '"', '') AS code,
         trim(claims, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM patent_records
), v AS (
  SELECT *, CASE WHEN claims IS NULL OR t = '' THEN CAST(0 AS BIGINT)
                 WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS BIGINT) END AS cl
  FROM k
), s AS (
  SELECT code AS country, sum(cl) AS total, count(*) AS n FROM v WHERE cl IS NOT NULL GROUP BY code
)
SELECT country, CAST((total - ((total % n) + n) % n) // n AS BIGINT) AS avg_claims FROM s
