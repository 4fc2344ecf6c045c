"""The Merkle manifest against trees built in plain Python."""

from collections import Counter

import pytest
from llm import bruteforce as plain
from pyspark.sql import functions as F

from citeline.llm import merkle

SCHEMA = "doc_id long, lang string, text string, root string"  # the last column's name clashes on purpose


def built(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return merkle.build_manifest(df.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))))


def leaf_of(row):
    return plain.sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 256, 257, 4], [700, 1, 5]])
def test_manifest_matches_plain_trees(spark, sizes):
    rows = [(i * 3 % 701, [None, "b", "é", "a"][g], f"téxt {i}", "x") for g, n in enumerate(sizes) for i in range(n)]
    found = Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"])))
                    for r in built(spark, rows).collect())
    assert found == plain.manifest([(r[1], r[0], leaf_of(r)) for r in rows])


def test_a_tree_of_several_heights(spark, monkeypatch):
    monkeypatch.setattr(merkle, "STEPS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 4)
    rows = [(i, "en" if i % 10 else "de", None if i % 9 == 0 else "x" * i, None) for i in range(300)]
    found = Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"])))
                    for r in built(spark, rows).collect())
    assert found == plain.manifest([(r[1], r[0], leaf_of(r)) for r in rows])


def test_altered_rows_are_found(spark):
    rows = [(i, "en", "", None) for i in range(40)] + [(None, None, None, None), (7, "en", "", None)]
    received = F.when(F.col("doc_id") == 3, F.lit("altered")).when(F.col("doc_id") != 4, F.col("leaf"))
    checked = merkle.check_rows(built(spark, rows).withColumn("received", received.otherwise(None)), "received")
    assert {r["doc_id"] for r in checked.where("NOT verified").collect()} == {3, 4, None}
    assert checked.count() == 42


def test_no_rows_have_no_root(spark):
    assert built(spark, []).count() == 0
