"""Top-k, heavy hitters, distinct counts and sampling over citations."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeline.operators.citations import citation_counts, valid_edges


def top_cited(edges: DataFrame, k: int = 100) -> DataFrame:
    """(rank, cited, n_citations): the ``k`` most cited patents, ties by patent number."""
    order = [F.col("n_citations").desc(), F.col("cited").asc()]
    top = citation_counts(edges).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "cited", "n_citations")


def heavy_cited(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """(cited, est_citations): patents receiving at least ``share`` of all citation rows.

    Counts are exact (a partial aggregate per task, then one shuffle); the
    total is a scalar subquery, not a join.
    """
    e = valid_edges(edges)
    total = e.select(F.count(F.lit(1))).scalar()
    return (citation_counts(edges).where(F.col("n_citations") >= F.lit(share) * total)
            .select("cited", F.col("n_citations").alias("est_citations")))


def distinct_citers(edges: DataFrame) -> DataFrame:
    """(cited, n_citers_approx): distinct citing patents per cited patent.

    Computed exactly in two aggregations -- distinct (cited, citing) pairs,
    then a count per cited patent.  The first shuffle is keyed by the pair,
    so a cited patent with a third of all rows is spread over every
    partition; a HyperLogLog sketch per cited patent would instead keep a
    fixed-size buffer for each of millions of mostly tiny groups.
    """
    pairs = valid_edges(edges).select("cited", "citing").distinct()
    return pairs.groupBy("cited").agg(F.count(F.lit(1)).alias("n_citers_approx"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    The draw hashes the row's source file and row index with the seed, so
    the same seed on the same files keeps the same rows whatever the
    partitioning, the cluster size or a retried task.  Identical rows are
    still drawn independently, since their row indexes differ.  A frame
    that is not a file scan falls back to ``DataFrame.sample``.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    try:
        h = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"), F.lit(seed))
        u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
        return df.where(u < F.lit(fraction)).select(*df.columns)
    except AnalysisException:
        # Not a file scan: Spark's own Bernoulli sampler, reproducible for the
        # same seed and the same partitioning of the input.
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
