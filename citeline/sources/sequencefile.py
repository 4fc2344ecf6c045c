"""Hadoop SequenceFiles with Text keys and Text values.

There is no DataFrame data source for SequenceFiles, so these two functions
use the RDD API; they are the only place in the library that does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeline.schemas import KEY_VALUE

TEXT_CLASS = "org.apache.hadoop.io.Text"


def write_sequencefile(df: DataFrame, path: str, key: str = "key", value: str = "value",
                       compression: str | None = None) -> None:
    """Write two string columns as a Text/Text SequenceFile folder, with no shuffle.

    Fails when ``path`` exists (Hadoop's output check), leaving it untouched.
    A null field is written as the empty string.
    """
    codec = {"gzip": "org.apache.hadoop.io.compress.GzipCodec",
             "bzip2": "org.apache.hadoop.io.compress.BZip2Codec"}.get(compression or "", None)
    pairs = df.select(key, value).rdd.map(lambda r: (r[0] or "", r[1] or ""))
    pairs.saveAsSequenceFile(path, compressionCodecClass=codec)


def read_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Read a Text/Text SequenceFile folder as ``(key string, value string)``."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT_CLASS, TEXT_CLASS)
    return spark.createDataFrame(rdd, KEY_VALUE)
