"""Caller-supplied row, group and external-program code."""

import sys

import pandas as pd
import pytest

from citeline.operators.custom import map_records, pipe_commands, reduce_groups
from citeline.plans.custom_jobs import country_claims_piped
from citeline.plans.reports import country_claims_average
from test_goldens import patents


def test_map_records_emits_zero_or_more_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (3, "d")], "id bigint, text string")

    def split_words(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, w) for i, t in zip(batch["id"], batch["text"]) for w in t.split()]
        return pd.DataFrame(rows, columns=["id", "word"])

    out = sorted(tuple(r) for r in map_records(df, split_words, "id bigint, word string").collect())
    assert out == [(1, "a"), (1, "b"), (1, "c"), (3, "d")]


def test_reduce_groups_with_combiner(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)] * 50, "k string, v bigint").repartition(4)

    def combine(batch):
        g = batch.groupby("k", sort=False)["v"].sum().reset_index()
        return g

    def total(group):
        return pd.DataFrame({"k": [group["k"].iloc[0]], "total": [int(group["v"].sum())]})

    out = sorted(tuple(r) for r in reduce_groups(df, ["k"], total, "k string, total bigint",
                                                combine=combine, combine_schema="k string, v bigint").collect())
    assert out == [("a", 150), ("b", 250)]


def test_pipe_runs_map_and_reduce(spark, tmp_path):
    mapper = tmp_path / "m.py"
    mapper.write_text("import sys\nfor l in sys.stdin:\n    w = l.strip()\n    print(w + '\\t1') if w else None\n")
    reducer = tmp_path / "r.py"
    reducer.write_text(
        "import sys\nk, n = None, 0\nfor l in sys.stdin:\n    a, b = l.rstrip('\\n').split('\\t')\n"
        "    if a != k:\n        print(f'{k}\\t{n}') if k is not None else None\n        k, n = a, 0\n"
        "    n += int(b)\nprint(f'{k}\\t{n}') if k is not None else None\n")
    lines = spark.createDataFrame([(w,) for w in ["x", "y", "x", "z", "x"]], "value string").repartition(3)
    out = pipe_commands(spark, lines, f"{sys.executable} m.py", f"{sys.executable} r.py",
                        [str(mapper), str(reducer)], num_reducers=2)
    assert sorted(tuple(r) for r in out.collect()) == [("x", "3"), ("y", "1"), ("z", "1")]


def test_pipe_fails_on_nonzero_exit(spark, tmp_path):
    bad = tmp_path / "bad.py"
    bad.write_text("import sys\nsys.exit(3)\n")
    lines = spark.createDataFrame([("x",)], "value string")
    with pytest.raises(Exception):
        pipe_commands(spark, lines, f"{sys.executable} bad.py", None, [str(bad)]).collect()


def test_piped_average_equals_builtin_one(spark, tmp_path):
    rows = [{"patent": 1, "gyear": 1970, "country": '"AA"', "claims": "1,234"},
            {"patent": 2, "gyear": 1970, "country": '"AA"', "claims": "10"},
            {"patent": 3, "gyear": 1970, "country": 'B,"B', "claims": " 7 "},
            {"patent": 4, "gyear": 1970, "country": '""', "claims": None}]
    patents(spark, rows).write.parquet(str(tmp_path / "patent_records.parquet"))
    piped = sorted(map(tuple, country_claims_piped(spark, str(tmp_path)).collect()))
    assert piped == sorted(map(tuple, country_claims_average(spark, str(tmp_path)).collect()))
    assert piped == [("", 0), ("AA", 10), ("B,B", 7)]
