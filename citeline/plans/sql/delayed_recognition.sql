-- Citations of each patent by age, measured against the line from its first year to its peak.
WITH y AS (SELECT patent, min(gyear) AS year FROM patent_records GROUP BY patent),
c AS (
  SELECT e.cited AS patent, a.year - b.year AS t, count(*) AS n
  FROM cite_edges e JOIN y a ON a.patent = e.citing JOIN y b ON b.patent = e.cited
  WHERE a.year >= b.year GROUP BY ALL
),
p AS (
  SELECT patent, sum(n) AS n_citations, first(t ORDER BY n DESC, t) AS peak, max(n) AS most,
         coalesce(max(n) FILTER (t = 0), 0) AS first
  FROM c GROUP BY patent
),
g AS (
  SELECT p.patent, s.t, coalesce(c.n, 0) AS n,
         (most - first) * s.t + (first - coalesce(c.n, 0)) * peak AS gap
  FROM p, LATERAL (SELECT unnest(range(0, peak + 1)) AS t) s LEFT JOIN c ON c.patent = p.patent AND c.t = s.t
),
s AS (
  SELECT patent, sum(gap / greatest(1, n)) AS total, first(t ORDER BY abs(gap) DESC, t) AS awakening
  FROM g GROUP BY patent
)
SELECT patent, CAST(n_citations AS BIGINT) AS n_citations, CAST(peak AS INTEGER) AS peak,
       CAST(awakening AS INTEGER) AS awakening, total / greatest(1, peak) AS beauty
FROM p JOIN s USING (patent)
