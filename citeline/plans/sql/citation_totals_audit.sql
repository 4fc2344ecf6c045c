-- Per year: records whose stored totals agree with counted ones.
WITH made AS (SELECT citing AS patent, count(*) AS made FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY citing),
     recv AS (SELECT cited AS patent, count(*) AS received FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited)
SELECT p.gyear, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(p.cmade IS NOT NULL AND p.cmade = coalesce(m.made, 0)) AS BIGINT) AS n_cmade_agree,
       CAST(count_if(p.creceive IS NOT NULL AND p.creceive = coalesce(r.received, 0)) AS BIGINT) AS n_creceive_agree
FROM patent_records AS p LEFT JOIN made AS m ON p.patent = m.patent LEFT JOIN recv AS r ON p.patent = r.patent
GROUP BY p.gyear
