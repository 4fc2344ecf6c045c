-- Byte length and MD5 of every raw file.
SELECT path, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS md5 FROM raw_files
