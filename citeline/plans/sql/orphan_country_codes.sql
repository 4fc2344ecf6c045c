-- Codes used by records that the lookup lacks.
SELECT replace(p.country, '"', '') AS country, CAST(count(*) AS BIGINT) AS n_patents
FROM patent_records AS p
WHERE NOT EXISTS (SELECT 1 FROM country_names AS n WHERE n.country = replace(p.country, '"', ''))
GROUP BY 1
