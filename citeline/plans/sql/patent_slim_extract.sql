-- The four used columns, country unquoted.
SELECT patent, gyear, replace(country, '"', '') AS country, claims FROM patent_records
