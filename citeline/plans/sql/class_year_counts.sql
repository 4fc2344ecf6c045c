-- Rows and distinct patents per category, subcategory and year.
SELECT cat, subcat, gyear, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT patent) AS BIGINT) AS n_patents
FROM patent_records GROUP BY cat, subcat, gyear
