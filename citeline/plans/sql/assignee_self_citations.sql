-- Citations made by each assignee's patents and those to its own patents.
WITH e AS (SELECT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL), m AS (SELECT DISTINCT patent, assignee FROM patent_records WHERE assignee IS NOT NULL)
SELECT a.assignee, CAST(count(*) AS BIGINT) AS n_made,
       CAST(count_if(EXISTS (SELECT 1 FROM m AS b WHERE b.patent = e.cited AND b.assignee = a.assignee)) AS BIGINT) AS n_self
FROM e JOIN m AS a ON e.citing = a.patent
GROUP BY a.assignee
