"""Repetition measures against plain Python, and what the rules keep."""

import random

from llm import bruteforce as plain
from pyspark.sql import functions as F

from citeline.llm import repetition


def made_up_texts():
    rng = random.Random(3)
    few = lambda n, k: " ".join(f"é{rng.randrange(k)}" for _ in range(n))
    line = few(9, 500)
    return [None, "", " \t\n\n", "one", "a b c a b c", "la " * 90, few(200, 9), few(300, 100), few(20_000, 3000),
            "\n".join([line, few(60, 900), line, " ", " ", line + "\r", "| $# <b> |", line]),
            few(80, 10_000), few(80, 10_000), "\U0001f600 x　 y\x0b" * 30, few(2, 9) + "\n" + few(2, 9)]


def test_measures_match_plain_python(spark):
    texts = made_up_texts() * 2
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    columns = [*repetition.MEASURES, *[F.round(c, 9) for c in ("in_5_grams", "in_10_grams", "in_lines")]]
    found = {r[0]: tuple(r)[1:] for r in repetition.measure_repetition(df).select("doc_id", *columns).collect()}
    assert found == {i: plain.repetition(t) for i, t in enumerate(texts)}


def test_small_slices_change_nothing(monkeypatch):
    import pyarrow as pa

    from citeline.llm.batches import slices
    texts = pa.array([t or "" for t in made_up_texts()])
    assert pa.concat_arrays(list(slices(texts, 100))).equals(texts)
    whole = repetition.measure(texts)
    parts = [repetition.measure(part) for part in slices(texts, 100)]
    assert all(list(whole[c]) == [v for p in parts for v in p[c]] for c in whole)


def test_rules_keep_prose_and_drop_repeats(spark):
    rng = random.Random(8)
    prose = " ".join(f"w{rng.randrange(5000)}" for _ in range(300))
    block = " ".join(f"w{rng.randrange(5000)}" for _ in range(60))
    texts = [prose, f"{prose} {block} {prose[:200]}", f"{block} {prose[:900]} {block}", "too short", None]
    rows = repetition.measure_repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r["base_failed"], r["kept"]) for r in sorted(rows)] == [
        (False, True), (False, True), (False, False), (True, False), (True, False)]
    assert repetition.measure_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
