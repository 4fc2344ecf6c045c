-- Groups of raw files with identical bytes.
SELECT md5(content) AS md5, CAST(octet_length(content) AS BIGINT) AS length,
       CAST(count(*) AS BIGINT) AS n_files, list(path ORDER BY path) AS paths
FROM raw_files GROUP BY content HAVING count(*) >= 2
