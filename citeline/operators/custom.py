"""Hooks for the caller's own code: per-row functions, per-group functions and
external programs fed through pipes.

They exist for logic Spark's built-in expressions cannot state; the
library's own jobs never use them.  Row and group functions run on Arrow
batches (``mapInPandas`` / ``applyInPandas``), never one Python call per row.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeline.functions.parsing import regex_literal
from citeline.session import ship_package


def map_records(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows; it may emit any number of rows per row."""

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: T.StructType | str,
                  combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  combine_schema: T.StructType | str | None = None) -> DataFrame:
    """Apply ``fn`` to all rows of each key group.

    ``fn`` gets a whole group as one pandas frame, so a group must fit in a
    Python worker's memory.  Pass ``combine`` -- a function that condenses
    one Arrow batch to a few rows per key, like a map-side combiner -- when
    a key may hold a large share of the rows: it runs before the shuffle,
    and ``fn`` then receives the combined rows (``combine_schema``).
    """
    ship_package(df.sparkSession)
    if combine is not None:
        df = map_records(df, combine, combine_schema or df.schema)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def run_program(cmd: str) -> Callable[[Iterator], Iterator[str]]:
    """A partition function that streams lines through the shell command ``cmd``.

    The command runs in the folder where Spark places files shipped with
    ``SparkContext.addFile``, reads one line per input row on stdin and
    its stdout lines become the output rows.  A non-zero exit status fails
    the task (and so the job).
    """

    def run(rows: Iterator) -> Iterator[str]:
        import subprocess
        import threading

        from pyspark import SparkFiles

        proc = subprocess.Popen(cmd, shell=True, cwd=SparkFiles.getRootDirectory(),
                                stdin=subprocess.PIPE, stdout=subprocess.PIPE, text=True,
                                encoding="utf-8", errors="surrogateescape")

        def feed() -> None:
            try:
                for r in rows:
                    v = r[0] if not isinstance(r, str) else r
                    proc.stdin.write(("" if v is None else v) + "\n")
            except BrokenPipeError:
                pass
            finally:
                try:
                    proc.stdin.close()
                except BrokenPipeError:
                    pass

        writer = threading.Thread(target=feed, daemon=True)
        writer.start()
        for line in proc.stdout:
            yield line.rstrip("\n")
        writer.join()
        code = proc.wait()
        if code != 0:
            raise RuntimeError(f"command {cmd!r} exited with status {code}")

    return run


def pipe_commands(spark: SparkSession, lines: DataFrame, map_cmd: str, reduce_cmd: str | None,
                  files: list[str], num_reducers: int | None = None, sep: str = "\t") -> DataFrame:
    """Run external programs over text lines, as a streaming map/reduce job.

    ``files`` are shipped to every executor; the commands run in the folder
    holding them.  The map program reads the ``value`` lines on stdin and
    prints ``key SEP value`` lines.  Those are hash-partitioned by key and
    sorted by key (byte order of the UTF-8 text), so the reduce program
    reads each key's lines together and keys in order.  Either program
    exiting non-zero fails the job.  Returns (key, value) split at the
    first ``sep``; value is null when a line has no ``sep``.
    """
    sc = spark.sparkContext
    ship_package(spark)
    for f in files:
        sc.addFile(os.path.abspath(f))
    line_schema = T.StructType([T.StructField("value", T.StringType())])
    mapped = spark.createDataFrame(
        lines.select("value").rdd.mapPartitions(run_program(map_cmd)).map(lambda s: (s,)), line_schema)
    if reduce_cmd is not None:
        key = F.split(F.col("value"), regex_literal(sep), 2).getItem(0)
        parts = [num_reducers] if num_reducers else []
        grouped = (mapped.withColumn("_key", key).repartition(*parts, "_key")
                   .sortWithinPartitions("_key").select("value"))
        mapped = spark.createDataFrame(
            grouped.rdd.mapPartitions(run_program(reduce_cmd)).map(lambda s: (s,)), line_schema)
    pieces = F.split(F.col("value"), regex_literal(sep), 2)
    return mapped.select(pieces.getItem(0).alias("key"), F.get(pieces, 1).alias("value"))
