"""Global positions, per-key file layout and the sort/validate pair."""

import os

from pyspark.sql import functions as F

from citeline.operators.sorting import (
    generate_sort_records,
    secondary_sort,
    sort_records,
    validate_sort,
    with_position,
)


def test_positions_follow_text_order(spark):
    df = spark.createDataFrame([(k,) for k in [9, 10, 100, 2, 11, 1000, 3]], "k bigint").repartition(4)
    out = with_position(df, [F.col("k").cast("string")], num_partitions=3).collect()
    by_pos = [r["k"] for r in sorted(out, key=lambda r: r["position"])]
    assert by_pos == sorted([9, 10, 100, 2, 11, 1000, 3], key=str)
    assert sorted(r["position"] for r in out) == list(range(7))


def test_secondary_sort_puts_each_key_in_one_file(spark, tmp_out):
    rows = [(c, y) for c in ["AA", "BB", "CC", "DD"] for y in [1999, 1963, 1980]]
    df = spark.createDataFrame(rows, "country string, gyear int")
    secondary_sort(df, ["country"], ["country", "gyear"], 3).write.csv(tmp_out)
    seen = {}
    for name in sorted(os.listdir(tmp_out)):
        if not name.startswith("part-"):
            continue
        lines = open(os.path.join(tmp_out, name)).read().split()
        for line in lines:
            c, y = line.split(",")
            assert seen.setdefault(c, name) == name
        keys = [tuple(x.split(",")) for x in lines]
        assert keys == sorted(keys)
    assert set(seen) == {"AA", "BB", "CC", "DD"}


def test_sort_and_validate(spark, tmp_path):
    recs = generate_sort_records(spark, 2000, num_partitions=4)
    good = str(tmp_path / "sorted")
    sort_records(recs, good, num_files=4)
    v = validate_sort(spark, good).collect()[0]
    assert v["n_rows"] == 2000 and v["n_violations"] == 0
    unsorted = str(tmp_path / "unsorted")
    recs.repartition(3).write.parquet(unsorted)
    bad = validate_sort(spark, unsorted).collect()[0]
    assert bad["n_violations"] > 0
    assert bad["checksum"] == v["checksum"]
    changed = str(tmp_path / "changed")
    (spark.read.parquet(good).withColumn("payload", F.when(F.col("row_id") == 5, F.lit(b"x")).otherwise(F.col("payload")))
     .write.parquet(changed))
    assert validate_sort(spark, changed).collect()[0]["checksum"] != v["checksum"]
