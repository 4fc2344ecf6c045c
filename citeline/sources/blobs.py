"""Whole files as rows: checksums and byte ranges.

A file is one ``binary`` value, so these operators scale with the number of
files; one file must fit in a single value (about 2 GB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Rows of (path, modification_time, length, content) for every file under ``path``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def file_checksums(files: DataFrame) -> DataFrame:
    """(path, length, md5): byte length and lower-case hex MD5 of each file's bytes."""
    return files.select(
        "path",
        F.octet_length("content").cast("bigint").alias("length"),
        F.md5("content").alias("md5"),
    )


def slice_bytes(files: DataFrame, start: int = 0, percentage: int = 100,
                content: str = "content") -> DataFrame:
    """(path, slice): the bytes from ``start`` per cent up to ``start + percentage`` per cent.

    Both bounds are capped at 100.  For L bytes the slice is
    ``[floor(L*start/100), floor(L*min(100, start+percentage)/100))``, so
    adjacent ranges concatenate to their union.
    """
    if start < 0 or percentage < 0:
        raise ValueError("start and percentage must not be negative")
    start = min(int(start), 100)
    end = min(100, start + int(percentage))
    n = F.octet_length(content).cast("bigint")
    lo = F.call_function("div", n * F.lit(start), F.lit(100))
    hi = F.call_function("div", n * F.lit(end), F.lit(100))
    return files.select("path", F.substring(F.col(content), lo + 1, hi - lo).alias("slice"))
