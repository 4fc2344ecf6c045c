-- Citation measures of every recorded patent, from all pairings of citation rows and records.
WITH e AS (
  SELECT row_number() OVER () AS id, citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
),
pairing AS (
  SELECT e.id, e.citing, e.cited, a.gyear - b.gyear AS lag, a.nclass AS citing_class, b.nclass AS cited_class,
         coalesce(a.assignee = b.assignee, false) AS own
  FROM e JOIN patent_records a ON a.patent = e.citing JOIN patent_records b ON b.patent = e.cited
),
known AS (SELECT e.id, e.citing, e.cited IN (SELECT patent FROM patent_records) AS recorded FROM e),
made AS (SELECT citing AS patent, count(*) AS n, avg(CAST(recorded AS INTEGER)) AS recorded_share FROM known GROUP BY citing),
received AS (SELECT cited AS patent, count(*) AS n FROM e GROUP BY cited),
own AS (SELECT citing AS patent, count(DISTINCT id) FILTER (own) AS n FROM pairing GROUP BY citing),
back AS (SELECT citing AS patent, avg(lag) AS lag FROM pairing GROUP BY citing),
ahead AS (SELECT cited AS patent, avg(lag) AS lag FROM pairing GROUP BY cited),
original AS (
  SELECT patent, 1 - sum(k * k) / (sum(k) * sum(k)) AS spread
  FROM (SELECT citing AS patent, cited_class, CAST(count(*) AS DOUBLE) AS k FROM e JOIN (SELECT patent, nclass AS cited_class FROM patent_records) r ON r.patent = e.cited GROUP BY ALL) GROUP BY patent
),
general AS (
  SELECT patent, 1 - sum(k * k) / (sum(k) * sum(k)) AS spread
  FROM (SELECT cited AS patent, citing_class, CAST(count(*) AS DOUBLE) AS k FROM pairing GROUP BY ALL) GROUP BY patent
)
SELECT p.patent, coalesce(made.n, 0) AS n_made, coalesce(received.n, 0) AS n_received, made.recorded_share,
       coalesce(own.n, 0) / made.n AS self_share, back.lag AS backward_lag, ahead.lag AS forward_lag,
       original.spread AS originality, general.spread AS generality
FROM (SELECT DISTINCT patent FROM patent_records) p
LEFT JOIN made USING (patent) LEFT JOIN received USING (patent) LEFT JOIN own USING (patent) LEFT JOIN back USING (patent)
LEFT JOIN ahead USING (patent) LEFT JOIN original USING (patent) LEFT JOIN general USING (patent)
