-- Every citation with the attributes of each record of both patents.
SELECT e.citing, e.cited, a.gyear AS citing_year, replace(a.country, '"', '') AS citing_country, a.nclass AS citing_class,
       a.assignee AS citing_assignee, b.gyear AS cited_year, replace(b.country, '"', '') AS cited_country,
       b.nclass AS cited_class, b.assignee AS cited_assignee
FROM cite_edges e LEFT JOIN patent_records a ON a.patent = e.citing LEFT JOIN patent_records b ON b.patent = e.cited
WHERE e.citing IS NOT NULL AND e.cited IS NOT NULL
