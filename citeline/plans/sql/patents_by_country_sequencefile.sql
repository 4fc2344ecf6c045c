-- Records keyed by unquoted country with value 'patent,gyear'.
SELECT replace(country, '"', '') AS key, CAST(patent AS VARCHAR) || ',' || CAST(gyear AS VARCHAR) AS value
FROM patent_records
