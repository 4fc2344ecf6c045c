-- Every pair of assignees, compared by the cosine of their patents per class.
WITH x AS (
  SELECT assignee, nclass, count(DISTINCT patent) AS x FROM patent_records WHERE assignee IS NOT NULL GROUP BY assignee, nclass
), t AS (
  SELECT assignee, CAST(sum(x) AS BIGINT) AS size, sqrt(sum(x * x)) AS norm FROM x GROUP BY assignee
), pairs AS (
  SELECT a.assignee, b.assignee AS other, sum(a.x * b.x) AS dot
  FROM x a JOIN x b ON a.nclass = b.nclass AND a.assignee <> b.assignee GROUP BY a.assignee, b.assignee
), pool AS (
  SELECT p.assignee, sum(dot / (a.norm * b.norm) * b.size) AS pool
  FROM pairs p JOIN t a ON a.assignee = p.assignee JOIN t b ON b.assignee = p.other GROUP BY p.assignee
)
SELECT t.assignee, t.size AS n_patents, coalesce(pool, 0) AS spillover_pool FROM t LEFT JOIN pool ON pool.assignee = t.assignee
