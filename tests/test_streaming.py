"""Streaming jobs: any batching, and a stop followed by a restart, give the batch result."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from citeline.operators.citations import citation_counts
from citeline.operators.quality import delivery_pairs
from citeline.streaming import jobs


def split_table(src, name, folder, parts):
    """Copy a table into ``parts`` parquet files named like the table."""
    t = pq.read_table(src)
    step = max(1, (t.num_rows + parts - 1) // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), folder / f"{name}-{i:03d}.parquet")


def test_counts_survive_restart(spark, sf001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    split_table(f"{sf001}/cite_edges.parquet", "cite_edges", data, 6)
    root = str(tmp_path / "state")
    first = jobs.streaming_citation_counts(spark, str(data), root=root, max_files=2)
    assert first.count() > 0
    # A restart over the same state sees no new files and keeps the totals.
    again = jobs.streaming_citation_counts(spark, str(data), root=root, max_files=4)
    batch = citation_counts(spark.read.parquet(f"{sf001}/cite_edges.parquet"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))


def test_counts_of_a_folder_table(spark, sf001, tmp_path):
    """A table stored as a folder of part files is streamed whole, across a restart."""
    table = tmp_path / "cite_edges.parquet"
    table.mkdir()
    src = pq.read_table(f"{sf001}/cite_edges.parquet")
    half = src.num_rows // 2
    pq.write_table(src.slice(0, half), table / "part-00000.parquet")
    root = str(tmp_path / "state")
    jobs.streaming_citation_counts(spark, str(tmp_path), root=root)
    pq.write_table(src.slice(half), table / "part-00001.parquet")
    out = jobs.streaming_citation_counts(spark, str(tmp_path), root=root)
    batch = citation_counts(spark.read.parquet(f"{sf001}/cite_edges.parquet"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_counts_with_late_files(spark, sf001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    src = pq.read_table(f"{sf001}/cite_edges.parquet")
    half = src.num_rows // 2
    pq.write_table(src.slice(0, half), data / "cite_edges-000.parquet")
    root = str(tmp_path / "state")
    jobs.streaming_citation_counts(spark, str(data), root=root)
    pq.write_table(src.slice(half), data / "cite_edges-001.parquet")
    out = jobs.streaming_citation_counts(spark, str(data), root=root)
    batch = citation_counts(spark.read.parquet(f"{sf001}/cite_edges.parquet"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_edge_dedup_and_delivery_ingest(spark, sf001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    split_table(f"{sf001}/cite_edges.parquet", "cite_edges", data, 3)
    pq.write_table(pq.read_table(f"{sf001}/cite_edges.parquet"), data / "cite_edges.parquet")
    split_table(f"{sf001}/cite_delivery_lines.parquet", "cite_delivery_lines", data, 4)
    dedup = jobs.streaming_edge_dedup(spark, str(data), root=str(tmp_path / "dedup"), max_files=1)
    edges = spark.read.parquet(f"{sf001}/cite_edges.parquet")
    expected = edges.where(F.col("citing").isNotNull() & F.col("cited").isNotNull()).distinct()
    assert sorted(map(tuple, dedup.collect())) == sorted(map(tuple, expected.collect()))
    added = jobs.streaming_delivery_ingest(spark, str(data), root=str(tmp_path / "ingest"), max_files=1)
    lines = spark.read.parquet(f"{sf001}/cite_delivery_lines.parquet")
    new = delivery_pairs(lines).join(expected, ["citing", "cited"], "left_anti")
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, new.collect()))


def test_counts_compact_into_snapshots(spark, sf001, tmp_path):
    import glob
    data = tmp_path / "data"
    data.mkdir()
    split_table(f"{sf001}/cite_edges.parquet", "cite_edges", data, 5)
    root = str(tmp_path / "state")
    out = jobs.streaming_citation_counts(spark, str(data), root=root, max_files=1, compact_every=2)
    assert glob.glob(f"{root}/snapshots/upto=*")
    batch = citation_counts(spark.read.parquet(f"{sf001}/cite_edges.parquet"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))
    again = jobs.streaming_citation_counts(spark, str(data), root=root, max_files=1, compact_every=2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))
