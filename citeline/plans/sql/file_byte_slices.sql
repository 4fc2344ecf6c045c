-- Bytes [floor(L*25/100), floor(L*75/100)) of every raw file.
WITH b AS (
  SELECT path, content, octet_length(content) AS n FROM raw_files
), r AS (
  SELECT path, content, (n * 25) // 100 AS lo, (n * 75) // 100 AS hi FROM b
)
SELECT path, unhex(substr(hex(content), CAST(2 * lo + 1 AS BIGINT), CAST(2 * (hi - lo) AS BIGINT))) AS slice FROM r
