"""Models of patent records recover what made-up patents were built from."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from citeline.operators.patent_models import feature_clusters, highly_cited
from citeline.schemas import TABLE_SCHEMAS


def records(spark, rows):
    """Patent records with the given columns; all others are null."""
    names = TABLE_SCHEMAS["patent_records"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLE_SCHEMAS["patent_records"])


def edges(spark, rows):
    return spark.createDataFrame(rows, "citing long, cited long")


def test_planted_clusters_are_found(spark):
    rng = random.Random(1)
    kinds = [(1, 5, 1965, 0), (2, 60, 1980, 3), (4, 12, 1995, 30)]  # category, claims, year, citations
    rows, cites = [], [(None, 1), (7, None)]
    for patent in range(600):
        cat, claims, year, cited = kinds[patent % 3]
        rows.append({"patent": patent, "cat": cat, "subcat": cat * 10 + 1, "gyear": year + rng.randrange(3),
                     "claims": str(claims + rng.randrange(3))})
        cites += [(10_000 + i, patent) for i in range(cited)]
    rows += [rows[0], {**rows[1], "claims": "n/a"}, {"patent": 900, "claims": None}]
    table, links = records(spark, rows), edges(spark, cites)
    found = {r["patent"]: (r["cluster"], r["distance"]) for r in feature_clusters(table, links, groups=4).collect()}
    assert len(found) == 601
    groups = defaultdict(Counter)
    for patent in range(600):
        groups[found[patent][0]][patent % 3] += 1
    assert all(len(kinds) == 1 for kinds in groups.values())
    again = {r["patent"]: (r["cluster"], r["distance"]) for r in feature_clusters(table, links, groups=4).collect()}
    assert {p: c for p, (c, _) in again.items()} == {p: c for p, (c, _) in found.items()}
    assert all(d == pytest.approx(again[p][1], abs=1e-6) for p, (_, d) in found.items())


def area_under_curve(labels, scores):
    order = np.argsort(np.argsort(scores)) + 1
    good = labels.sum()
    return (order[labels == 1].sum() - good * (good + 1) / 2) / (good * (len(labels) - good))


def test_newer_highly_cited_patents_are_recognised(spark):
    rng = random.Random(2)
    rows, cites = [], []
    for patent in range(4_000):
        claims, cat = rng.randrange(1, 60), rng.randrange(1, 7)
        often = rng.random() < (0.7 if claims > 40 and cat in (3, 4) else 0.05)
        rows.append({"patent": patent, "cat": cat, "subcat": cat * 10, "gyear": 1970 + patent // 200, "claims": str(claims),
                     "creceive": rng.randrange(20), "country": '"US"'})
        cites += [(10_000 + i, patent) for i in range(12 if often else rng.randrange(9))]
    found = highly_cited(records(spark, rows + rows[:5]), edges(spark, cites)).toPandas()
    assert len(found) == 4_000 and found["score"].between(0, 1).all()
    new = found[found["held_out"]]
    assert 800 <= len(new) <= 1_200 and new["gyear"].min() > found[~found["held_out"]]["gyear"].max()
    assert area_under_curve(new["highly_cited"].to_numpy(), new["score"].to_numpy()) > 0.7
    picked = new.nlargest(60, "score")["highly_cited"].mean()
    assert picked > 3 * new["highly_cited"].mean()


def test_models_without_patents_or_citations(spark):
    none = edges(spark, [])
    assert feature_clusters(records(spark, []), none).count() == 0
    assert highly_cited(records(spark, []), none).count() == 0
    alone = records(spark, [{"patent": 1, "gyear": 1980}, {"patent": 2}])
    assert {r["score"] for r in highly_cited(alone, none).collect()} == {0.0}
