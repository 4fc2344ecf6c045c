"""Deliveries are told apart by their files, and numbers are parsed strictly."""

from pyspark.sql import functions as F

from citeline.operators import linkage, quality
from citeline.plans import ingest


def deliver(spark, folder, name, lines):
    rows = [("d.txt", n, v) for n, v in enumerate(['"CITING","CITED"', *lines], 1)]
    spark.createDataFrame(rows, "file string, line_no long, value string").write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet")


def test_changed_delivery_adds_its_new_pairs(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, 2), (3, 2)], "citing long, cited long").write.parquet(f"{folder}/cite_edges.parquet")
    deliver(spark, folder, "cite_delivery_lines", ["1,2", "5,2"])
    added = lambda: sorted(map(tuple, ingest.ingest_cite_delivery(spark, folder).collect()))
    counts = lambda: sorted(map(tuple, ingest.citation_counts_upsert(spark, folder).collect()))
    assert added() == [(5, 2)] and added() == [(5, 2)]
    assert counts() == [(2, 3)] and counts() == [(2, 3)]
    deliver(spark, folder, "cite_delivery_lines", ["5,2", "7,8"])
    assert added() == [(7, 8)]
    assert counts() == [(2, 3), (8, 1)]


def test_carriage_returns_inside_a_line_are_rejected(spark):
    lines = ["1,2", "1,2\r", "1,2\r\r", "1\r,2"]
    df = spark.createDataFrame([("f", n, v) for n, v in enumerate(lines, 2)], "file string, line_no long, value string")
    assert [r["value"] for r in quality.delivery_quarantine(df).orderBy("line_no").collect()] == lines[2:]


def test_index_of_a_class_with_billions_of_citations(spark):
    rows = spark.createDataFrame([(1, "a", 4_000_000_000), (1, "b", 4_000_000_000)], "cited long, cls string, k long")
    assert linkage._diversity(rows, "cited", "n", "index").select(F.round("index", 6)).first()[0] == 0.5
