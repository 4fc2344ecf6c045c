-- Non-null citation rows occurring at least twice.
SELECT citing, cited, CAST(count(*) AS BIGINT) AS n_rows
FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
GROUP BY citing, cited
HAVING count(*) >= 2
