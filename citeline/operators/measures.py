"""Measures of single patents over time, and the wide citation table they can be taken from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeline.functions.parsing import country_code
from citeline.operators.citations import valid_edges
from citeline.operators.linkage import assignee_members, generality_index, made_and_received, originality_index


def delayed_recognition(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(patent, n_citations, peak, awakening, beauty): how long a patent was overlooked before its best year.

    A patent's year is the smallest of its records; citations from older
    patents are left out.  ``peak`` is the age with most citations.  ``beauty`` adds up how
    far the citations of each age lie below the straight line from the
    first year to the peak, and ``awakening`` is the age farthest from that line.

    Citations are counted per age before they are gathered, so a patent holds
    one entry per age, however often it is cited.
    """
    years = patents.groupBy("patent").agg(F.min("gyear").alias("year")).where("year IS NOT NULL")
    ends = lambda end: years.select(F.col("patent").alias(end), F.col("year").alias(f"{end}_year"))
    by_year = valid_edges(edges).join(ends("citing"), "citing").groupBy("cited", "citing_year").agg(F.count("*").alias("n"))
    by_age = by_year.join(ends("cited"), "cited").select(
        "cited", "n", (F.col("citing_year") - F.col("cited_year")).alias("age")).where("age >= 0")
    lives = (by_age.groupBy(F.col("cited").alias("patent"))
             .agg(F.sum("n").alias("n_citations"), F.max(F.struct("n", -F.col("age"))).alias("top"),
                  F.map_from_entries(F.collect_list(F.struct("age", "n"))).alias("ages"))
             .select("patent", "n_citations", "ages", F.col("top.n").alias("most"), (-F.col("top.col2")).alias("peak")))
    at = lambda age: F.coalesce(F.try_element_at("ages", age), F.lit(0))
    first = at(F.lit(0))

    def gap(age):  # distance below the line times the peak's age: a whole number, so ties are exact
        return (F.col("most") - first) * age + (first - at(age)) * F.col("peak")

    gaps = F.transform(F.sequence(F.lit(0), F.col("peak")), lambda age: F.struct(
        F.abs(gap(age)).alias("size"), (-age).alias("sooner"), (gap(age) / F.greatest(at(age), F.lit(1))).alias("part")))
    total = F.aggregate(F.col("gaps.part"), F.lit(0.0), lambda held, part: held + part)
    return (lives.withColumn("gaps", gaps)
            .select("patent", "n_citations", "peak", (-F.array_max("gaps")["sooner"]).alias("awakening"),
                    (total / F.greatest("peak", F.lit(1))).alias("beauty")))


def patent_measures(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """The citation measures of every recorded patent, counted anew from the citation table.

    n_made and n_received count citation rows.  recorded_share and self_share
    are the parts of a patent's references that have a record, and that share an assignee with
    it.  The lags are mean differences in grant year, originality and generality the spread over the
    classes of cited and citing patents; repeated records count again.  A
    measure without anything to count is null.
    """
    pairs = valid_edges(edges).groupBy("citing", "cited").agg(F.count("*").alias("n"))
    records = patents.groupBy("patent").agg(F.count("*").alias("r"), F.sum("gyear").alias("years"))
    made, received = made_and_received(edges)

    def mean_year(own: str, other: str) -> DataFrame:
        """Mean grant year of the records at the other ends, and the citation rows that have any."""
        return (pairs.join(records.withColumnRenamed("patent", other), other).groupBy(F.col(own).alias("patent"))
                .agg((F.sum(F.col("n") * F.col("years")) / F.sum(F.col("n") * F.col("r"))).alias(f"{other}_year"),
                     F.sum("n").alias(f"{other}_known")))

    members = assignee_members(patents)
    own = (pairs.join(members.withColumnRenamed("patent", "citing"), "citing")
           .join(members.withColumnRenamed("patent", "cited"), ["cited", "assignee"], "left_semi")
           .select("citing", "cited", "n").distinct().groupBy(F.col("citing").alias("patent")).agg(F.sum("n").alias("own")))
    parts = [made, received, own, mean_year("citing", "cited"), mean_year("cited", "citing"),
             originality_index(edges, patents).select(F.col("citing").alias("patent"), "originality"),
             generality_index(edges, patents).select(F.col("cited").alias("patent"), "generality")]
    whole = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    year = F.col("years") / F.col("r")
    return reduce(lambda held, part: held.join(part, "patent", "left"), parts, records).select(
        "patent", whole("made").alias("n_made"), whole("received").alias("n_received"),
        (whole("cited_known") / F.col("made")).alias("recorded_share"), (whole("own") / F.col("made")).alias("self_share"),
        (year - F.col("cited_year")).alias("backward_lag"), "originality",
        (F.col("citing_year") - year).alias("forward_lag"), "generality").select(
        "patent", "n_made", "n_received", "recorded_share", "self_share", "backward_lag", "forward_lag",
        "originality", "generality")


def citation_facts(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """Every citation row with year, country, class and assignee of both patents.

    A citation is repeated for each pairing of its patents' records and kept,
    with nulls, where an end has none.
    """
    def described(end: str) -> DataFrame:
        return patents.select(F.col("patent").alias(end), F.col("gyear").alias(f"{end}_year"),
                              country_code("country").alias(f"{end}_country"), F.col("nclass").alias(f"{end}_class"),
                              F.col("assignee").alias(f"{end}_assignee"))
    facts = valid_edges(edges).join(described("citing"), "citing", "left").join(described("cited"), "cited", "left")
    return facts.select("citing", "cited", *(f"{end}_{what}" for end in ("citing", "cited")
                                             for what in ("year", "country", "class", "assignee")))
