-- Every value of every column as text, counted per column.
WITH p AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM patent_records),
e AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM cite_edges),
c AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM country_names),
cells AS (
  SELECT 'patent_records' AS table_name, column_name, v FROM p UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'cite_edges', column_name, v FROM e UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'country_names', column_name, v FROM c UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), counts AS (
  SELECT table_name, column_name, v, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS n_null,
       count(v) AS n_distinct, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS n_top
FROM counts GROUP BY table_name, column_name
