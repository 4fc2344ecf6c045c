"""Merging raw citation deliveries into the citation table, exactly once.

The citation table is a base Parquet table plus one folder per applied
delivery.  A delivery is validated, its bad lines are quarantined and its
new pairs -- valid, distinct and not yet in the table -- are written to a
staging folder that is then renamed into place.  A rename is atomic, so a
stop leaves either the whole delivery or none of it; a rerun finds the
published folder and appends nothing twice.

Stored citation counts follow the same log-structured pattern: a base
count table plus one increment folder per delivery holding only the cited
patents that delivery touches.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeline.operators.citations import citation_counts, valid_edges
from citeline.operators.quality import check_delivery, delivery_pairs
from citeline.plans.common import table
from citeline.session import work_dir
from citeline.sources.files import committed, output_exists, publish_dir

EDGE_COLUMNS = ["citing", "cited"]


def new_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs of a delivery that equal no row of the citation table.

    The table is scanned once and reduced to the rows that match a delivery
    pair (a semi-join, whose small delivery side adaptive execution can
    broadcast), and only that reduced set is anti-joined with the pairs.
    The citation table itself is never shuffled for a delivery.
    """
    existing = valid_edges(edges).select(*EDGE_COLUMNS).join(pairs, EDGE_COLUMNS, "left_semi")
    return pairs.join(existing, EDGE_COLUMNS, "left_anti")


def _publish(spark: SparkSession, df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as Parquet to ``root/name`` through a private staging folder."""
    final = f"{root}/{name}"
    staged = f"{root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staged)
    publish_dir(spark, staged, final)
    return final


class CitationStore:
    """A citation table made of a base table and appended delivery folders."""

    def __init__(self, spark: SparkSession, base: DataFrame, root: str):
        self.spark = spark
        self.base = base.select(*EDGE_COLUMNS)
        self.root = root.rstrip("/")

    def delivery_path(self, delivery_id: str) -> str:
        return f"{self.root}/appended/delivery={delivery_id}"

    def has(self, delivery_id: str) -> bool:
        return committed(self.spark, self.delivery_path(delivery_id))

    def appended(self, exclude: str | None = None) -> DataFrame | None:
        path = f"{self.root}/appended"
        if not output_exists(self.spark, path):
            return None
        df = self.spark.read.parquet(path)
        if "delivery" not in df.columns:
            return None
        if exclude is not None:
            df = df.where(F.col("delivery") != exclude)
        return df.select(*EDGE_COLUMNS)

    def read(self, exclude: str | None = None) -> DataFrame:
        """All citation rows: the base table plus every published delivery."""
        extra = self.appended(exclude)
        return self.base if extra is None else self.base.unionByName(extra)

    def append(self, delivery_id: str, rows: DataFrame) -> str:
        return _publish(self.spark, rows.select(*EDGE_COLUMNS), f"{self.root}/appended",
                        f"delivery={delivery_id}")


def ingest_delivery(spark: SparkSession, lines: DataFrame, store: CitationStore, delivery_id: str,
                    quarantine_root: str) -> DataFrame:
    """Validate ``lines``, quarantine the bad ones and append the new pairs once.

    Returns the citation rows this delivery adds.  If the delivery was
    already published (a rerun, or a restart after the publish step) the
    published rows are returned and nothing is written.
    """
    if not store.has(delivery_id):
        qpath = f"{quarantine_root.rstrip('/')}/delivery={delivery_id}"
        if not committed(spark, qpath):
            bad = check_delivery(lines).where(~F.col("valid")).select("file", "line_no", "value")
            _publish(spark, bad, quarantine_root.rstrip("/"), f"delivery={delivery_id}")
        new = new_pairs(delivery_pairs(lines), store.read(exclude=delivery_id))
        store.append(delivery_id, new)
    return spark.read.parquet(store.delivery_path(delivery_id)).select(*EDGE_COLUMNS)


def _data_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def input_version(df: DataFrame) -> str:
    """Names the files behind ``df``: changes with any file's path, size or modification time."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    n, total = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{n}:{total}".encode()).hexdigest()[:16]


def ingest_cite_delivery(spark: SparkSession, data_dir: str, root: str | None = None,
                         delivery_id: str | None = None) -> DataFrame:
    """Merge the raw delivery table into the citation table of ``data_dir``.

    The store lives under ``root`` (default: a folder of the shared work
    root fixed per data folder, so reruns find earlier progress).
    """
    root = root or work_dir(spark, "citation_store", _data_key(data_dir), fresh=False)
    lines = table(spark, data_dir, "cite_delivery_lines")
    store = CitationStore(spark, table(spark, data_dir, "cite_edges"), root)
    return ingest_delivery(spark, lines, store, delivery_id or input_version(lines), f"{root}/quarantine")


class CountStore:
    """Citation counts as a base table plus per-delivery increments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    def ensure_base(self, edges: DataFrame) -> None:
        """Write the base counts once; a rerun keeps the published table."""
        if not committed(self.spark, self.base_path):
            _publish(self.spark, citation_counts(edges), self.root, "base")

    def increment_path(self, delivery_id: str) -> str:
        return f"{self.root}/increments/delivery={delivery_id}"

    def apply(self, delivery_id: str, increments: DataFrame) -> None:
        """Record one delivery's (cited, n_new) rows unless already recorded."""
        if not committed(self.spark, self.increment_path(delivery_id)):
            _publish(self.spark, increments.select("cited", "n_new"), f"{self.root}/increments",
                     f"delivery={delivery_id}")

    def current(self) -> DataFrame:
        """Counts after every applied delivery."""
        base = self.spark.read.parquet(self.base_path)
        inc_root = f"{self.root}/increments"
        if not output_exists(self.spark, inc_root):
            return base
        inc = (self.spark.read.parquet(inc_root).groupBy("cited")
               .agg(F.sum("n_new").alias("n_new")))
        j = base.join(inc, "cited", "full")
        return j.select("cited", (F.coalesce("n_citations", F.lit(0)) + F.coalesce("n_new", F.lit(0)))
                        .cast("bigint").alias("n_citations"))


def citation_counts_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                           delivery_id: str | None = None) -> DataFrame:
    """Stored citation counts updated with the delivery's new citations.

    Only the cited patents the delivery touches get increment rows; applying
    the same delivery again changes nothing.
    """
    root = root or work_dir(spark, "count_store", _data_key(data_dir), fresh=False)
    edges = table(spark, data_dir, "cite_edges")
    lines = table(spark, data_dir, "cite_delivery_lines")
    delivery_id = delivery_id or input_version(lines)
    root = f"{root}/base-{input_version(edges)}"  # changed base rows start new counts
    store = CountStore(spark, root)
    store.ensure_base(edges)
    # Pairs that an earlier delivery brought are not new again.
    added = ingest_delivery(spark, lines, CitationStore(spark, edges, f"{root}/citations"), delivery_id,
                            f"{root}/quarantine")
    store.apply(delivery_id, added.groupBy("cited").agg(F.count("*").alias("n_new")))
    return store.current()
