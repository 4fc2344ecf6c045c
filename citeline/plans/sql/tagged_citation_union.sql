-- Citation rows tagged 'cite' and record countries tagged 'country'.
SELECT cited AS key, 'cite' AS tag, CAST(citing AS VARCHAR) AS value FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
UNION ALL
SELECT patent AS key, 'country' AS tag, replace(country, '"', '') AS value FROM patent_records
