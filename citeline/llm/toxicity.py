"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeline.llm.common import scratch, stored
from citeline.session import ship_package

BUCKETS = 1 << 20        # hashed n-grams
SIZES = (3, 4, 5, 6)     # bytes per n-gram of the lower-cased UTF-8 text
KEPT_FEATURES = 4_000    # n-grams that tell the classes apart best
TRAINING_ROWS = 40_000   # bound on the labelled documents that a model is trained on
STEP = np.uint32(0x01000193)


def gram_codes(text: str | None):
    """Yield the bucket of every n-gram of a text, one array per size."""
    letters = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8"), np.uint8).astype(np.uint32)
    mixed, code = letters * np.uint32(0x85EBCA6B), letters * np.uint32(0x9E3779B1)
    for n in range(2, min(max(SIZES), len(letters)) + 1):
        code = code[:-1] * STEP ^ mixed[n - 1:]
        if n in SIZES:
            yield (code ^ code >> np.uint32(15)) & np.uint32(BUCKETS - 1)


def kept_grams(text: str | None, place: np.ndarray) -> np.ndarray:
    """Distinct features of a text; ``place`` maps a bucket to its feature, or -1."""
    found = [place[codes] for codes in gram_codes(text)]
    return np.unique(np.concatenate([f[f >= 0] for f in found])) if found else np.zeros(0, place.dtype)


def places(grams: np.ndarray) -> np.ndarray:
    place = np.full(BUCKETS, -1, np.int16)
    place[grams] = np.arange(len(grams))
    return place


@dataclass
class ToxicityModel:
    """Kept n-gram buckets with their naive Bayes ratios and fitted weights, and the bias.

    A text's features are the ratios of its n-grams, scaled to unit length.
    """

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def _count_batches(batches):
    counts, seen = np.zeros((2, BUCKETS), np.int64), np.zeros(BUCKETS, bool)
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            for codes in gram_codes(text.as_py()):
                seen[codes] = True
            found = np.flatnonzero(seen)
            counts[toxic, found] += 1
            seen[found] = False
    found = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[0, found]), pa.array(counts[1, found])],
                                     ["gram", "clean", "toxic"])


def _select_batches(grams: np.ndarray):
    def run(batches):
        place = places(grams)
        for batch in batches:
            rows = [kept_grams(t.as_py(), place).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.int32()))],
                                             ["toxic", "grams"])
    return run


def fit_logistic(rows: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray,
                 penalty: float = 0.05, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-penalised logistic regression.

    ``rows`` lists the features present in each text; a present feature has
    the value ``scale`` gives it, and every text is scaled to unit length.
    Accelerated gradient descent.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    gram = np.concatenate(rows).astype(np.int64)
    value = scale[gram] / np.sqrt(np.bincount(at, scale[gram] ** 2, len(rows)) + 1)[at]
    n, base = len(rows), np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    w, b = np.zeros(len(scale)), base
    ahead_w, ahead_b = w, b
    rate = 1 / (0.25 * 2 + penalty / n)  # curvature: a quarter of the squared row length, bias included
    for k in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(at, value * ahead_w[gram], n) + ahead_b, -30, 30))) - toxic
        new_w = ahead_w - rate * (np.bincount(gram, value * miss[at], len(scale)) / n + penalty / n * ahead_w)
        new_b = ahead_b - rate * miss.mean()
        ahead_w, ahead_b = new_w + k / (k + 3) * (new_w - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new_w, new_b
    return w, b


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    Trains on at most about ``TRAINING_ROWS`` labels, chosen by a hash of the
    document id; other values of ``toxic`` are left out.  The sample's size is
    what allows its labels to be broadcast, so no text is shuffled.  The n-grams
    whose presence differs most between the classes are kept, each is scaled by
    its naive Bayes log-count ratio, and a logistic regression weighs them.
    Without rows of both classes the model scores near 1 if all labelled rows
    are toxic, near 0 otherwise.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, TRAINING_ROWS / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                    f"{scratch(spark, 'toxicity')}/sample")
    sums = (sample.mapInArrow(_count_batches, "gram long, clean long, toxic long")
            .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean_n, toxic_n = sizes.get(0, 0), sizes.get(1, 0)
    if not clean_n or not toxic_n:
        none = np.zeros(0)
        return ToxicityModel(none.astype(np.int64), none, none, 30.0 if toxic_n else -30.0)
    # Contrast of the two presence rates in standard errors.
    rate = (F.col("toxic") + F.col("clean")) / float(clean_n + toxic_n)
    contrast = F.abs(F.col("toxic") / toxic_n - F.col("clean") / clean_n) / F.sqrt(
        rate * (1.0 + 1e-6 - rate) * (1 / clean_n + 1 / toxic_n))
    best = sums.orderBy(contrast.desc(), "gram").limit(KEPT_FEATURES).toPandas()
    ratio = np.log(((best["toxic"] + 1) / (toxic_n + 2)) / ((best["clean"] + 1) / (clean_n + 2))).to_numpy()
    grams = best["gram"].to_numpy()
    rows = sample.mapInArrow(_select_batches(grams), "toxic int, grams array<int>").toPandas()
    w, bias = fit_logistic([np.asarray(g, np.int64) for g in rows["grams"]], rows["toxic"].to_numpy(float), ratio)
    return ToxicityModel(grams, ratio, w, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the score of its whole ``text``, from 0 to 1, as ``column``.

    A null or empty text gets the score of a text without any known n-gram.
    An earlier column of that name is replaced.
    """
    docs = docs.drop(column)
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # at most KEPT_FEATURES n-grams

    def run(batches):
        known = shared.value
        place, weighted, squares = places(known.grams), known.weights * known.ratios, known.ratios ** 2
        for batch in batches:
            found = [kept_grams(t.as_py(), place) for t in batch.column("text")]
            raw = np.array([weighted[f].sum() / np.sqrt(squares[f].sum() + 1) for f in found], float) + known.bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))],
                                             [*batch.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, `{column}` double")
