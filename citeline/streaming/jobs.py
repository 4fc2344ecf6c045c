"""Streaming jobs: counts kept current, deduplicated citations and delivery ingest."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeline.functions.parsing import country_code
from citeline.functions.text import words
from citeline.operators.citations import valid_edges
from citeline.plans.ingest import CitationStore, ingest_delivery
from citeline.schemas import TABLE_SCHEMAS
from citeline.session import work_dir
from citeline.sources.files import committed, output_exists, publish_dir


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``data_dir`` as they arrive.

    Files named ``<name>*.parquet``, and the parts of folders so named, are
    picked up; ``max_files`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def stream_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """The fixed state folder of ``job`` over ``data_dir``, so a rerun resumes."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "streams", job, key, fresh=False)


def _idempotent_batch_writer(root: str):
    """foreachBatch function writing each batch once to ``root/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = f"{root}/batch={batch_id}"
        if committed(spark, final):
            return
        staged = f"{root}/_staging/batch={batch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(staged)
        publish_dir(spark, staged, final)

    return write


def run_to_completion(query_df: DataFrame, root: str, output_mode: str, sink) -> None:
    """Process everything available now, then stop; progress lives in ``root/checkpoint``."""
    q = (query_df.writeStream.outputMode(output_mode)
         .option("checkpointLocation", f"{root}/checkpoint")
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _latest(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.max_by(value, "batch").alias(value))


def current_counts(spark: SparkSession, root: str, keys: list[str], value: str) -> DataFrame | None:
    """Latest total per key: the newest snapshot plus the batches written after it.

    Batch folders are partitions (``batch=<id>``), so older batches are
    pruned from the scan rather than read and discarded.
    """
    updates = f"{root}/updates"
    if not output_exists(spark, updates):
        return None
    hist = spark.read.parquet(updates)
    snap_root = f"{root}/snapshots"
    if output_exists(spark, snap_root):
        snaps = spark.read.parquet(snap_root)
        upto = snaps.agg(F.max("upto")).first()[0]
        if upto is not None:
            base = snaps.where(F.col("upto") == upto).select(*keys, value, F.col("upto").alias("batch"))
            hist = base.unionByName(hist.where(F.col("batch") > upto).select(*keys, value, "batch"))
    return _latest(hist, keys, value)


def keep_counts_current(counts: DataFrame, keys: list[str], value: str, root: str,
                        compact_every: int = 50) -> DataFrame:
    """Run a streaming aggregation in update mode and return the current totals.

    Each batch writes only the keys it changed, with their new totals; the
    current table is the latest total of every key.  Once ``compact_every``
    batches have accumulated after the newest snapshot, the current table
    is written as a new snapshot (``snapshots/upto=<batch>``), so reads
    stay bounded however long the stream runs.
    """
    run_to_completion(counts, root, "update", _idempotent_batch_writer(f"{root}/updates"))
    spark = counts.sparkSession
    current = current_counts(spark, root, keys, value)
    if current is None:
        schema = T.StructType(list(counts.schema.fields))
        return spark.createDataFrame([], schema)
    batches = spark.read.parquet(f"{root}/updates").agg(F.max("batch")).first()[0]
    snap_root = f"{root}/snapshots"
    last = (spark.read.parquet(snap_root).agg(F.max("upto")).first()[0]
            if output_exists(spark, snap_root) else -1)
    if batches is not None and batches - last >= compact_every:
        final = f"{snap_root}/upto={batches}"
        if not committed(spark, final):
            staged = f"{snap_root}/_staging/upto={batches}-{uuid.uuid4().hex[:12]}"
            current.write.mode("errorifexists").parquet(staged)
            publish_dir(spark, staged, final)
        current = current_counts(spark, root, keys, value)
    return current


def streaming_citation_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files: int | None = None,
        compact_every: int = 50) -> DataFrame:
    """In-degree of every cited patent, kept current as citation rows arrive."""
    root = root or stream_root(spark, "citation_counts", data_dir)
    edges = table_stream(spark, data_dir, "cite_edges", max_files)
    counts = valid_edges(edges).groupBy("cited").agg(F.count(F.lit(1)).alias("n_citations"))
    return keep_counts_current(counts, ["cited"], "n_citations", root, compact_every)


def streaming_word_count(spark: SparkSession, data_dir: str, root: str | None = None,
                         max_files: int | None = None,
        compact_every: int = 50) -> DataFrame:
    """Word frequencies of the corpus, kept current as lines arrive."""
    root = root or stream_root(spark, "word_count", data_dir)
    lines = table_stream(spark, data_dir, "book_lines", max_files)
    counts = (lines.select(F.explode(words("value")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return keep_counts_current(counts, ["word"], "n", root, compact_every)


def streaming_country_year_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                                  max_files: int | None = None,
        compact_every: int = 50) -> DataFrame:
    """Records per country and year, kept current as records arrive (late years included)."""
    root = root or stream_root(spark, "country_year_counts", data_dir)
    patents = table_stream(spark, data_dir, "patent_records", max_files)
    counts = (patents.groupBy(country_code("country").alias("country"), "gyear")
              .agg(F.count(F.lit(1)).alias("n_patents")))
    return keep_counts_current(counts, ["country", "gyear"], "n_patents", root, compact_every)


def streaming_edge_dedup(spark: SparkSession, data_dir: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Every distinct non-null citation once, whatever the batching and restarts.

    ``dropDuplicates`` keeps the set of seen pairs in the state store, so a
    repeat arriving in a later batch is dropped; the file sink's commit log
    makes the output exactly-once.  With no event time there is no
    watermark and the state holds every distinct pair -- use the RocksDB
    state store provider at scale.
    """
    root = root or stream_root(spark, "edge_dedup", data_dir)
    edges = table_stream(spark, data_dir, "cite_edges", max_files)
    distinct = valid_edges(edges).select("citing", "cited").dropDuplicates(["citing", "cited"])
    q = (distinct.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/output")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.parquet(f"{root}/output").select("citing", "cited")


def streaming_delivery_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Ingest delivery lines as they arrive into the citation store, each new pair once.

    Every micro-batch is one delivery of the store (id ``stream-<batch>``):
    its bad lines go to the quarantine and its valid pairs not yet in the
    store -- base table or earlier batches -- are appended.  Returns every
    pair the stream has added.
    """
    root = root or stream_root(spark, "delivery_ingest", data_dir)
    store = CitationStore(spark, spark.read.schema(TABLE_SCHEMAS["cite_edges"])
                          .parquet(f"{data_dir.rstrip('/')}/cite_edges.parquet"), f"{root}/store")
    lines = table_stream(spark, data_dir, "cite_delivery_lines", max_files)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_delivery(batch.sparkSession, batch, store, f"stream-{batch_id:09d}", f"{root}/quarantine")

    run_to_completion(lines, root, "append", ingest)
    added = store.appended()
    if added is None:
        return spark.createDataFrame([], "citing bigint, cited bigint")
    return added
