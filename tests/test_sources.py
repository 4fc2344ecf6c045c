"""Readers and writers: round trips and refusal to overwrite."""

import gzip
import bz2
import os

import pytest
from citeline.sources import (
    load_table,
    read_sequencefile,
    write_sequencefile,
)


def test_sequencefile_round_trip(spark, tmp_out):
    df = spark.createDataFrame([("JP", "4101646,1978"), ("", "1,2")], "key string, value string")
    write_sequencefile(df, tmp_out)
    assert sorted(tuple(r) for r in read_sequencefile(spark, tmp_out).collect()) == [("", "1,2"), ("JP", "4101646,1978")]
    with pytest.raises(Exception):
        write_sequencefile(df, tmp_out)


def test_load_table_is_repeatable(spark, tmp_path):
    df = spark.createDataFrame([(1, 2), (3, 4)], "citing bigint, cited bigint")
    loc = str(tmp_path / "cite_t")
    load_table(spark, "cite_repeat_test", df, loc)
    load_table(spark, "cite_repeat_test", df, loc)
    assert spark.table("cite_repeat_test").count() == 2
    spark.sql("DROP TABLE cite_repeat_test")
