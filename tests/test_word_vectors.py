"""Word vectors: words that share their surroundings end up side by side."""

import random

import numpy as np

from citeline.operators.word_vectors import nearest_words, neighbours, word_vectors


def made_up_lines(fields=12, words=15, lines=3_000):
    """Invented lines, each drawn from one field's own words and a few that all fields use."""
    rng = random.Random(5)
    name = lambda field, i: "f" + "abcdefghijklmno"[field] + "w" + "abcdefghijklmno"[i]
    everywhere = ["the", "of", "and", "in"]
    out = []
    for n in range(lines):
        field = n % fields
        out.append(" ".join(rng.choice(everywhere) if rng.random() < 0.4 else name(field, rng.randrange(words))
                            for _ in range(12)))
    return out


def test_words_of_one_field_are_nearest(spark):
    lines = spark.createDataFrame([(x,) for x in [*made_up_lines(), "", "alone", None, "fawa rare"]], "value string")
    found = word_vectors(lines, size=16).cache()
    rows = {r["word"]: np.array(r["vector"]) for r in found.collect()}
    assert len(rows) == found.count() == 12 * 15 + 4 + 2
    assert not rows["alone"].any() and rows["rare"].any()
    own = [w for w in rows if len(w) == 4 and w[0] == "f" and w[2] == "w"]
    matrix = np.stack([rows[w] for w in own])
    assert np.allclose(np.linalg.norm(matrix, axis=1), 1)
    close = matrix @ matrix.T - 2 * np.eye(len(own))
    same = [own[i][1] == own[j][1] for i, line in enumerate(close) for j in np.argsort(-line)[:10]]
    assert np.mean(same) > 0.95
    near = nearest_words(found, ["fawa"], k=5).collect()
    assert len(near) == 5 and all(r["near"].startswith("fa") or r["near"] == "rare" for r in near)


def test_neighbours_are_counted_within_lines(spark):
    lines = spark.createDataFrame([("a b c a",), ("b",), ("c b",)], "value string")
    assert {tuple(r) for r in neighbours(lines, window=2).collect()} == {
        ("a", "b", 2), ("b", "a", 2), ("a", "c", 2), ("c", "a", 2), ("b", "c", 2), ("c", "b", 2)}


def test_no_words(spark):
    assert word_vectors(spark.createDataFrame([("",), ("12",)], "value string"), size=4).count() == 0
