"""Ordering: per-key file layout, total order with positions, and a
sort/validate pair for large binary-keyed record sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def secondary_sort(df: DataFrame, partition_cols: list[str], sort_cols: list[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Put all rows of each ``partition_cols`` key in one partition, ordered by ``sort_cols``.

    Written out, each key's rows land in exactly one file, in order.
    """
    parts = [num_partitions] if num_partitions else []
    return df.repartition(*parts, *partition_cols).sortWithinPartitions(*sort_cols)


def order_by(df: DataFrame, keys: list[str], as_text: bool = False) -> DataFrame:
    """Total order on ``keys``, numeric or by their decimal text (``"10" < "9"``)."""
    cols = [F.col(k).cast("string") if as_text else F.col(k) for k in keys]
    return df.orderBy(*cols)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of every row in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted, each partition's rows are
    counted, and a partition's offset is the sum of the counts before it.
    Only one row per partition reaches the offset computation.  ``order``
    must break all ties for the position to be deterministic.  The sorted
    rows are checkpointed so that the counts and the rows come from the same
    materialisation.
    """
    parts = [num_partitions] if num_partitions else []
    s = (df.repartitionByRange(*parts, *order).sortWithinPartitions(*order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()))
    s = s.checkpoint(eager=True)
    sizes = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (s.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def generate_sort_records(spark: SparkSession, n: int, key_bytes: int = 10, payload_bytes: int = 90,
                          seed: int = 0, num_partitions: int | None = None) -> DataFrame:
    """(row_id, key, payload): ``n`` deterministic records with binary keys.

    Keys are the leading bytes of a digest of (seed, row id); payloads
    repeat the row id's digest to the requested length.
    """
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    key = F.unhex(F.substring(digest, 1, 2 * key_bytes))
    reps = payload_bytes // 32 + 1
    payload = F.substring(F.unhex(F.repeat(F.sha2(F.col("id").cast("string"), 256), reps)), 1, payload_bytes)
    return ids.select(F.col("id").alias("row_id"), key.alias("key"), payload.alias("payload"))


def sort_records(records: DataFrame, path: str, key: str = "key", num_files: int | None = None,
                 tie_breaker: str | None = "row_id", mode: str = "errorifexists") -> None:
    """Write ``records`` as Parquet files in one global order of ``key``.

    Range partitioning samples the keys to choose boundaries; each file
    holds one contiguous key range, sorted within.
    """
    order = [key] + ([tie_breaker] if tie_breaker else [])
    parts = [num_files] if num_files else []
    (records.repartitionByRange(*parts, *order).sortWithinPartitions(*order)
     .write.mode(mode).parquet(path))


def validate_sort(spark: SparkSession, path: str, key: str = "key") -> DataFrame:
    """(n_rows, n_violations, checksum) of sorted Parquet files.

    A violation is a key smaller than its predecessor in the same file, or
    a file whose first key is below the previous file's last key (files in
    order of the number in their name).  The checksum sums a 32-bit digest of every row, so it
    does not depend on order but changes when any key or payload changes.
    """
    df = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    fields = [c for c in df.columns if not c.startswith("_")]
    row_digest = F.conv(F.substring(F.md5(F.to_json(F.struct(*fields))), 1, 8), 16, 10)
    w = Window.partitionBy("_file").orderBy("_idx")
    within = df.select("_file", "_idx", F.col(key).alias("_k"), row_digest.cast("decimal(38,0)").alias("_h"),
                       F.lag(F.col(key)).over(w).alias("_prev"))
    per_file = within.groupBy("_file").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_k") < F.col("_prev"))).alias("_bad"),
        F.sum("_h").alias("_sum"),
        F.min_by("_k", "_idx").alias("_first"),
        F.max_by("_k", "_idx").alias("_last"))
    fw = Window.orderBy(F.regexp_extract("_file", r"([0-9]+)", 1).try_cast("bigint"), "_file")
    between = per_file.withColumn("_prev_last", F.lag("_last").over(fw))
    return between.agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        (F.sum("_bad") + F.count_if(F.col("_prev_last").isNotNull() & (F.col("_first") < F.col("_prev_last"))))
        .cast("bigint").alias("n_violations"),
        F.sum("_sum").cast("decimal(38,0)").alias("checksum"))
