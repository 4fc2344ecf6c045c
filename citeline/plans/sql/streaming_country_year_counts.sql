-- Records per unquoted country and year.
SELECT replace(country, '"', '') AS country, gyear, CAST(count(*) AS BIGINT) AS n_patents
FROM patent_records GROUP BY 1, 2
