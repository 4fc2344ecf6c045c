"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeline.llm.common import free_name, scratch, stored

BUCKET_ROWS = 1_000_000


class DigestIndex:
    """Digests of every text accepted so far, bucketed and sorted by digest.

    A catalog table over Parquet files at ``location``: opening the same
    location again continues with what is there.  Rows are (digest, keep_id, batch);
    ``batch`` names the run that added them.  Because the table is bucketed,
    the join that looks new digests up does not shuffle it.

    ``expected`` is the number of digests that the index will hold; a new index
    gets a bucket for each ``BUCKET_ROWS`` of them, and as many as there are
    shuffle partitions at least.  An existing one must be opened with the same number.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, expected: int):
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-expected // BUCKET_ROWS))
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(f"""CREATE TABLE IF NOT EXISTS `{name}` (digest STRING, keep_id BIGINT, batch STRING) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                      LOCATION '{location}'""")

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows (digest, keep_id, batch) whose digests the index does not hold."""
        (rows.select("digest", "keep_id", "batch").repartition(self.buckets, "digest")
         .write.insertInto(self.name))


def accept_new_texts(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Add the texts of ``docs`` that ``index`` lacks, and say which rows stay.

    Texts are compared byte for byte through their SHA-256; null counts as
    empty.  Returns one row per distinct (digest, doc_id): digest, doc_id,
    ``repeats`` (input rows with both), group_size (input rows with this text),
    keep_id and kept.  Of equal texts new to the index the largest doc_id
    stays; a text that the index already held keeps its earlier keep_id and
    none of its new rows.  A null doc_id stays only where a text has no other.

    Texts enter the index before the caller has stored the result.  To be able
    to repeat a run that stopped in between, name it by ``batch``: what the same batch
    added earlier counts as new again, so the repeated run loses no document.
    """
    batch = batch or uuid.uuid4().hex
    folder = scratch(docs.sparkSession, "digests")
    # One row per distinct document first, so a text held by a third of all
    # rows is already small when digests meet.
    rows = stored(
        docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
        .groupBy("digest", "doc_id").agg(F.count("*").alias("repeats")), f"{folder}/rows")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size"))
    new = stored(groups.hint("merge").join(index.rows(), "digest", "left_anti"), f"{folder}/new")
    index.append(new.withColumn("batch", F.lit(batch)))
    # Read back without its buckets: the last join can then split a text that very many rows hold.
    held = stored(index.rows().join(groups.select("digest", "group_size"), "digest"), f"{folder}/held")
    return rows.join(held, "digest").select(
        "digest", "doc_id", "repeats", "group_size", "keep_id",
        ((F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"))


def label_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows equal in text and doc_id, only one is marked as kept.
    """
    found = accept_new_texts(docs, index, batch)
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
            .select("doc_id", "keep_id", "group_size", (F.col("kept") & (F.col("copy") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def keep_first_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    found = accept_new_texts(docs, index, batch).where("kept")
    own = free_name(docs, "digest")
    keyed = docs.withColumn(own, F.sha2(F.coalesce("text", F.lit("")), 256))

    def matching(keys: DataFrame) -> DataFrame:
        same = (keyed[own] == keys["digest"]) & keyed["doc_id"].eqNullSafe(keys["doc_id"])
        return keyed.join(keys, same, "left_semi")

    # Only documents repeated with their id need a pass that drops rows.
    once = matching(found.where("repeats = 1"))
    repeated = matching(found.where("repeats > 1")).dropDuplicates([own])
    return once.unionByName(repeated).drop(own)
