-- The example row function: (country, claims) for every record whose claims parse.
WITH k AS (
  SELECT replace(country, '"', '') AS code, claims, trim(claims, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM patent_records
), v AS (
  SELECT code, CASE WHEN claims IS NULL OR t = '' THEN CAST(0 AS BIGINT)
                    WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS BIGINT) END AS cl
  FROM k
)
SELECT code AS country, cl AS claims FROM v WHERE cl IS NOT NULL
