"""A vector for every word, learnt from the words around it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeline.functions.text import words
from citeline.operators.graph import Scratch
from citeline.operators.text import spread
from citeline.session import ship_package


def neighbours(lines: DataFrame, window: int = 5, column: str = "value") -> DataFrame:
    """(word, near, n): how often two words stand at most ``window`` words apart in a line, in both directions."""
    row = spread(lines.select(column)).select(words(column).alias("w")).where(F.size("w") > 1)
    after = F.transform("w", lambda word, i: F.struct(word.alias("word"), F.slice("w", i + 2, F.lit(window)).alias("next")))
    pairs = (row.select(F.inline(after)).select("word", F.explode("next").alias("near"))
             .groupBy("word", "near").agg(F.count("*").alias("n")))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), "n")).groupBy(
        "word", "near").agg(F.sum("n").alias("n"))


def associations(pairs: DataFrame, least: int = 5) -> DataFrame:
    """(word, near, w): positive pointwise mutual information of words and the words near them.

    Only words with ``least`` neighbours or more serve as ``near``: what
    stands beside a word seen once says little about it.  Counts of near words are
    raised to the power 0.75, which keeps rare ones from scoring too high.
    """
    own = pairs.groupBy("word").agg(F.sum("n").alias("a"))
    near = own.where(F.col("a") >= least).select(F.col("word").alias("near"), F.pow("a", F.lit(0.75)).alias("b"))
    total = near.select(F.sum("b")).scalar()
    score = F.log(F.col("n") * F.col("total") / (F.col("a") * F.col("b")))
    return (pairs.join(own, "word").join(near, "near").withColumn("total", total)
            .select("word", "near", score.alias("w")).where("w > 0"))


def _product(weights: DataFrame, vectors: DataFrame) -> DataFrame:
    """(word, v): for every word, the sum of its near words' vectors times their weights.

    Vectors are summed within each task first, so a word with very many
    different neighbours costs one vector per task.
    """
    near = vectors.select(F.col("word").alias("near"), array_to_vector("v").alias("v"))
    return (weights.join(near, "near").groupBy("word").agg(Summarizer.sum(F.col("v"), F.col("w")).alias("v"))
            .select("word", vector_to_array("v").alias("v")))


def _times(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Every vector multiplied by a small square matrix."""
    turn = F.pandas_udf(lambda v: pd.Series(list(np.stack(v) @ matrix)) if len(v) else v, "array<double>")
    return vectors.select("word", turn("v").alias("v"))


def _gram(left: DataFrame, size: int) -> np.ndarray:
    """The ``size`` x ``size`` matrix of inner products between the columns that the vectors form."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["v"])
                total += rows.T @ rows
        yield pd.DataFrame({"g": [total.ravel()]})

    tasks = left.select("v").mapInPandas(of_task, "g array<double>")
    return tasks.agg(Summarizer.sum(array_to_vector("g")).alias("g")).first()["g"].toArray().reshape(size, size)


def _whitening(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(matrix that makes the columns orthonormal, their lengths along the main directions); empty directions become 0."""
    values, turn = np.linalg.eigh(gram)
    values, turn = values[::-1], turn[:, ::-1]
    real = values > 1e-10 * max(values[0], 1e-300)
    lengths = np.sqrt(np.where(real, values, 1.0))
    return turn * np.where(real, 1.0 / lengths, 0.0), np.where(real, lengths, 0.0)


def word_vectors(lines: DataFrame, size: int = 64, window: int = 5, least: int = 5, rounds: int = 6,
                 column: str = "value") -> DataFrame:
    """(word, vector): words used in like surroundings get vectors that point the same way.

    The table of associations between words is reduced to its ``size``
    strongest directions by subspace iteration: every round multiplies the table
    with the vectors found so far, as one join and one sum, and makes the
    directions orthonormal again.  Only matrices of ``size`` x ``size`` numbers reach
    the driver, whatever the vocabulary.  Vectors have length 1; a word that
    never stands near a frequent enough one has a zero vector.  A rerun gives the
    same vectors but for rounding.
    """
    spark = lines.sparkSession
    ship_package(spark)
    scratch = Scratch(spark)
    pairs = scratch.cut(neighbours(lines, window, column))
    weights = scratch.cut(associations(pairs, least))
    common = weights.select(F.col("near").alias("word")).distinct()
    square = scratch.cut(weights.join(common, "word", "left_semi"))
    signs = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.when(F.xxhash64("word", i) % 2 == 0, 1.0).otherwise(-1.0))
    basis = scratch.cut(common.select("word", signs.alias("v")))
    for _ in range(rounds):
        raw = scratch.cut(_product(square, basis))
        scratch.release(basis)
        turn, strength = _whitening(_gram(raw, size))
        basis = scratch.cut(_times(raw, turn))
        scratch.release(raw)
    # Dividing by the root of each direction's strength leaves it weighted by that root.
    scale = np.diag(np.where(strength > 0, 1.0 / np.sqrt(np.maximum(strength, 1e-300)), 0.0))
    found = _times(_product(weights, basis), scale)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    unit = found.withColumn("length", length).select(
        "word", F.transform("v", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)).alias("v"))
    every = spread(lines.select(column)).select(F.explode(words(column)).alias("word")).distinct()
    zero = F.array_repeat(F.lit(0.0), size)
    return every.join(unit, "word", "left").select("word", F.coalesce("v", zero).alias("vector"))


def nearest_words(vectors: DataFrame, wanted: list[str], k: int = 10) -> DataFrame:
    """(word, near, closeness): the ``k`` words used most like each of the ``wanted`` ones."""
    asked = vectors.where(F.col("word").isin(wanted)).select(F.col("word").alias("asked"), F.col("vector").alias("own"))
    found = {r["asked"]: r["own"] for r in asked.collect()}  # one vector per wanted word
    parts = []
    for word, own in found.items():
        dot = F.aggregate(F.zip_with("vector", F.lit(own), lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        parts.append(vectors.where(F.col("word") != word).select(F.lit(word).alias("word"), F.col("word").alias("near"),
                                                                  dot.alias("closeness"))
                     .orderBy(F.desc("closeness"), "near").limit(k))
    empty = vectors.sparkSession.createDataFrame([], "word string, near string, closeness double")
    for part in parts:
        empty = empty.unionByName(part)
    return empty
