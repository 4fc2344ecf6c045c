"""Ranked search against scoring every document in plain Python."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from llm import bruteforce as plain

from citeline.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, term string", "item_id long, text string, score int"


def made_up_rows():
    rng = random.Random(12)
    common = [f"W{int(rng.paretovariate(0.7)) % 900}" for _ in range(30_000)]
    text = lambda n: " ".join(rng.choices(common, k=n))
    docs = [text(rng.randrange(1, 120)) for _ in range(900)] + [None, "", "...", "é1 É1 \U0001f600", text(20_000)]
    docs += docs[:30] * 3  # repeated texts tie
    items = [text(n) for n in (1, 2, 5, 30, 30, 200)] + [docs[0], None, "", "missing-word", "É1 é1 é1"]
    return list(enumerate(docs)), list(enumerate(items))


def ranked(spark, docs, items, folder, k=20):
    index = lexical_search.build_index(spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(3))
    index.write.parquet(folder)
    found = lexical_search.search(spark.read.parquet(folder), spark.createDataFrame([(*i, 1) for i in items], ITEMS), k)
    return Counter(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()))


@pytest.mark.parametrize("shard_bytes, terms", [(16 << 20, 100_000), (5000, 100)])
def test_best_documents(spark, tmp_out, monkeypatch, shard_bytes, terms):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "SEARCH_TERMS", terms)
    docs, items = made_up_rows()
    assert ranked(spark, docs, items, tmp_out) == plain.ranked_documents(docs, items, 20)


def test_repeated_items_and_missing_ids(spark, tmp_out):
    docs, items = [(1, "a b"), (2, "b"), (None, "a a")], [(5, "b b"), (5, "a"), (None, "a")]
    assert ranked(spark, docs, items, tmp_out) == plain.ranked_documents(docs[:2], [(5, "a")], 20)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])])
def test_nothing_to_find(spark, tmp_out, docs, items):
    assert not ranked(spark, docs, items, tmp_out)


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31 - 1, 0])
    data, at = lexical_search.pack(values)
    assert (lexical_search.unpack(data) == values).all() and at[-1] == len(data)


def test_small_blocks_and_shards(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    docs, items = made_up_rows()
    expected = plain.ranked_documents(docs, items, 5)
    held, n, total = Counter(), 0, 0
    for _, text in docs:
        terms = plain.TERM.findall((text or "").translate(plain.UPPER))
        held.update(set(terms))
        n, total = n + bool(terms), total + len(terms)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
    best = {i: lexical_search.Best(5) for i, _ in items}
    for at in range(0, len(docs), 100):
        ids, texts = zip(*docs[at:at + 100])
        batch = lexical_search.index_texts(pa.array(ids), pa.array([t or "" for t in texts]), at)
        shard = lexical_search.Shard(pa.Table.from_batches([batch]), (n, total))
        for i, text in items:
            counts = Counter(plain.TERM.findall((text or "").translate(plain.UPPER)))
            lexical_search.search_shard(shard, {t: weight(t) * c for t, c in counts.items()}, best[i])
    found = Counter((i, r, int(d), int(s)) for i, b in best.items() for r, (d, s) in enumerate(zip(b.ids, b.scores), 1))
    assert found == expected


def test_weak_lists_stay_compressed():
    """Blocks whose maxima cannot lift a document over the threshold are never opened."""
    texts = ["rare common"] * 3 + ["common filler"] * 5000
    rows = pa.Table.from_batches([lexical_search.index_texts(pa.array(range(5003)), pa.array(texts), 0)])
    shard, best = lexical_search.Shard(rows, (5003, 10_006)), lexical_search.Best(3)
    lexical_search.search_shard(shard, {"rare": 7000, "common": 10}, best)
    assert sorted(best.ids) == [0, 1, 2]
    assert sum(shard.open[shard.row["common"]][2]) == 1
