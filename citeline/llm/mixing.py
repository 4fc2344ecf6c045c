"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeline.llm.common import count_words, free_name, scratch, stored

ROWS_PER_BUCKET = 2_000
BUCKETS_PER_RUN = 1_000


def running_total(rows: DataFrame, keys: list[str], bucket: str, order: list[str], size: str) -> DataFrame:
    """Add ``total``: the sum of ``size`` up to and including each row, in order, per ``keys``.

    ``bucket`` must not decrease along ``order``.  Buckets are summed first, and
    runs of buckets before them, so no task ever sorts a whole group, only one
    bucket or one run of sums.
    """
    run = F.floor(F.col(bucket) / BUCKETS_PER_RUN)
    sums = rows.groupBy(*keys, bucket).agg(F.sum(size).alias("_sum")).withColumn("_run", run)
    runs = sums.groupBy(*keys, "_run").agg(F.sum("_sum").alias("_sum"))
    earlier = lambda *within: Window.partitionBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    whole = lambda total: F.coalesce(total, F.lit(0))
    runs = runs.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_run").alias("_of_run"),
                       whole(F.sum("_sum").over(earlier(*keys).orderBy("_run"))).alias("_start"))
    matches = lambda names, prefix: reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(prefix + b)) for a, b in names], F.lit(True))
    before = sums.join(runs, matches([("_run", "run"), *[(k, k) for k in keys]], "_of_")).select(
        *[F.col(k).alias(f"_{k}") for k in [*keys, bucket]],
        (F.col("_start") + whole(F.sum("_sum").over(earlier(*keys, "_run").orderBy(bucket)))).alias("_before"))
    same = matches([(k, k) for k in [*keys, bucket]], "_")
    within = (Window.partitionBy(*keys, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(before, same)
            .withColumn("total", F.col("_before") + F.sum(size).over(within))
            .drop("_before", *[f"_{k}" for k in [*keys, bucket]]))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` times all sizes by them.  No target exceeds ``most_repeats``
    times its source; what is cut off goes to the others by weight.  Sources
    sorted by the level at which they fill up form a prefix of full ones, so
    prefix sums give the common level of the rest.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = (sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
               .withColumn("full_at", F.col("cap") / F.col("weight")))
    everything = Window.orderBy("full_at", F.col("source").isNull(), "source")
    earlier = everything.rowsBetween(Window.unboundedPreceding, -1)
    later = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level if exactly the sources before this one are full; the first
    # source that this level does not fill sets the level of all the rest.
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    return (weighed.withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), True).over(whole))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_sources(docs: DataFrame, weights: list[float], share: float, most_repeats: int = 2,
                seed: int = 17, size: Column | None = None) -> DataFrame:
    """How many words of every document the mix takes.

    Every source is shuffled by a seeded hash and passed over up to
    ``most_repeats`` times.  A document's virtual finish time is the number of
    its source's words up to its end divided by the source's target; the
    documents of all sources are put in order of finish time and cut where
    the total reaches the budget, ``share`` times all words.  Documents are
    taken whole, so a source may miss its target by about one document.

    Reads doc_id, source and text.  Returns one row per input row: doc_id,
    text_hash, source, size, source_size, target, taken.  Rows equal in id, text and
    source are interchangeable.  Empty and null texts have size 0 and are
    taken 0 words.  A source of size 0 has target 0.
    """
    folder = scratch(docs.sparkSession, "mixing")
    items = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                               (count_words(F.col("text")) if size is None else size).alias("size")),
                   f"{folder}/items")
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stored(source_targets(sizes, weights, share, most_repeats), f"{folder}/targets")
    budget, buckets = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)) * share,
                                F.ceil(F.coalesce(F.sum("n"), F.lit(0)) / ROWS_PER_BUCKET) + 1).first()

    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 40))
    shuffled = (items.withColumn("place", place)
                .withColumn("bucket", F.floor(F.col("place") * int(buckets) / (1 << 40))))
    timed = running_total(shuffled, ["source"], "bucket", ["place", "doc_id", "text_hash"], "size")
    timed = (timed.withColumnRenamed("source", "_source")
             .join(targets, F.col("_source").eqNullSafe(targets["source"])).drop("_source"))
    passes = (timed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
              .withColumn("finish", F.when(F.col("target") > 0, (F.col("total") + F.col("pass") * F.col("source_size"))
                                           / F.col("target")).otherwise(0.0))
              .drop("total", "bucket"))
    # Finish times run evenly from 0 to 1, where sources reach their targets, each short by less than a
    # document.  So the budget is spent soon after 1, and later passes need no place in the queue.
    open_sources = targets.where(F.col("target") < F.col("source_size") * most_repeats)
    short = items.groupBy("source").agg(F.max("size").alias("longest")).agg(F.sum("longest")).first()[0] or 0
    room = open_sources.agg(F.sum("target")).first()[0]
    last = 1 + short / room if room else 1.0
    passes = stored(passes.withColumn("waits", (F.col("size") > 0) & (F.col("finish") <= last + 1e-9))
                    .withColumn("slot", F.floor(F.col("finish") * int(buckets))), f"{folder}/queued")
    ordered = running_total(passes.where("waits"), [], "slot",
                            ["finish", "source", "place", "doc_id", "text_hash", "pass"], "size")
    ordered = ordered.unionByName(passes.where("NOT waits"), allowMissingColumns=True)
    row = ["doc_id", "text_hash", "source", "size", "source_size", "target"]
    taken = F.when(F.col("total") <= F.lit(float(budget)), F.col("size")).otherwise(0)
    # Repeated rows share a group: each stands for as many passes as it has rows.
    grouped = ordered.groupBy(*row).agg(F.sum(taken).alias("all_taken"),
                                        (F.count("*") / most_repeats).cast("long").alias("rows"))
    return (grouped.withColumn("i", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .withColumn("times", F.when(F.col("size") > 0, (F.col("all_taken") / F.col("size")).cast("long")).otherwise(0))
            # deal the passes taken evenly over equal rows
            .withColumn("taken", F.col("size") * (F.floor(F.col("times") / F.col("rows"))
                                                  + (F.col("i") <= F.col("times") % F.col("rows")).cast("long")))
            .select(*row, "taken"))


def write_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``mix`` takes, each as often as it is taken."""
    own, times, turn = (free_name(docs, name) for name in ("hash", "times", "turn"))
    keys = (mix.where("taken > 0").groupBy("doc_id", "text_hash", "source")
            .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias(times)))
    keyed = docs.withColumn(own, F.xxhash64("text"))
    same = (keyed[own] == keys["text_hash"]) & keyed["doc_id"].eqNullSafe(keys["doc_id"]) \
        & keyed["source"].eqNullSafe(keys["source"])
    return (keyed.join(keys, same).select(*[keyed[c] for c in docs.columns], times)
            .withColumn(turn, F.explode(F.sequence(F.lit(1), times))).drop(times, turn))
