-- Patent numbers with several rows and their number of distinct versions.
WITH v AS (
  SELECT patent, count(*) AS k FROM patent_records
  GROUP BY patent, gyear, gdate, appyear, country, postate, assignee, asscode, claims, nclass, cat, subcat,
           cmade, creceive, ratiocit, general, original, fwdaplag, bckgtlag, selfctub, selfctlb, secdupbd, secdlwbd
)
SELECT patent, CAST(sum(k) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM v GROUP BY patent HAVING sum(k) >= 2
