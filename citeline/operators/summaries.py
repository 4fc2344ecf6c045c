"""Summaries of the patent records by country, year and class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeline.functions.parsing import country_code, floor_div
from citeline.operators.records import split_claims


def country_year_counts(patents: DataFrame) -> DataFrame:
    """(country, gyear, n_patents): record rows per unquoted country and year."""
    return (patents.groupBy(country_code("country").alias("country"), "gyear")
            .agg(F.count(F.lit(1)).alias("n_patents")))


def country_avg_claims(patents: DataFrame) -> DataFrame:
    """(country, avg_claims): mean claims per country, floored toward minus infinity.

    Blank and null claims count as 0 and stay in the denominator; rows whose
    claims do not parse are dropped.  Sum and count are exact integers, so
    the floor needs no floating point.
    """
    kept, _ = split_claims(patents)
    agg = (kept.groupBy(country_code("country").alias("country"))
           .agg(F.sum("claims_n").alias("_s"), F.count(F.lit(1)).alias("_n")))
    return agg.select("country", floor_div("_s", "_n").cast("bigint").alias("avg_claims"))


def claims_median(patents: DataFrame) -> DataFrame:
    """(country, n, median_claims): exact lower median of kept claims per country.

    Claims take few distinct values, so the job first counts rows per
    (country, claims) -- a partial aggregate that shrinks even a country
    holding half of all records to one row per distinct value -- and then
    walks the cumulative counts.  No group's values are ever collected.
    """
    kept, _ = split_claims(patents)
    hist = (kept.groupBy(country_code("country").alias("country"), F.col("claims_n").alias("v"))
            .agg(F.count(F.lit(1)).alias("k")))
    w = Window.partitionBy("country").orderBy("v")
    hist = (hist.withColumn("cum", F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("n", F.sum("k").over(Window.partitionBy("country"))))
    target = F.call_function("div", F.col("n") + 1, F.lit(2))
    return (hist.where(F.col("cum") >= target)
            .groupBy("country").agg(F.first("n").alias("n"), F.min("v").alias("median_claims"))
            .select("country", F.col("n").cast("bigint"), F.col("median_claims").cast("bigint")))


def claims_quantiles(patents: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """(country, q50, q90, q99): approximate claims quantiles per country.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches after the shuffle; the rank error is at most
    ``n / accuracy``.
    """
    kept, _ = split_claims(patents)
    q = F.percentile_approx("claims_n", list(probs), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    agg = kept.groupBy(country_code("country").alias("country")).agg(q.alias("_q"))
    return agg.select("country", *[F.col("_q").getItem(i).cast("bigint").alias(n) for i, n in enumerate(names)])


def country_timeline(patents: DataFrame, names: DataFrame | None = None,
                     item_sep: str = ";", arrow: str = "->") -> DataFrame:
    """(country, name, timeline): every year's count in one string, years ascending.

    Built from the per-(country, year) counts, so the per-country array
    holds one small struct per year with patents, never the records.
    """
    counts = country_year_counts(patents)
    per_country = (counts.groupBy("country")
                   .agg(F.sort_array(F.collect_list(F.struct("gyear", "n_patents"))).alias("_years")))
    timeline = F.array_join(
        F.transform("_years", lambda s: F.concat(s["gyear"].cast("string"), F.lit(arrow),
                                                 s["n_patents"].cast("string"))), item_sep)
    out = per_country.select("country", timeline.alias("timeline"))
    if names is None:
        return out.select("country", F.col("country").alias("name"), "timeline")
    looked = out.join(names.select("country", F.col("name").alias("_name")), "country", "left")
    return looked.select("country", F.coalesce("_name", "country").alias("name"), "timeline")


def year_coverage(patents: DataFrame, threshold: int = 5) -> DataFrame:
    """(n_below, n_at_least): countries with fewer than / at least ``threshold`` distinct years."""
    years = (patents.select(country_code("country").alias("country"), "gyear").distinct()
             .groupBy("country").agg(F.count(F.lit(1)).alias("y")))
    return years.agg(F.count_if(F.col("y") < threshold).cast("bigint").alias("n_below"),
                     F.count_if(F.col("y") >= threshold).cast("bigint").alias("n_at_least"))


def country_share_by_year(patents: DataFrame) -> DataFrame:
    """(gyear, country, n_patents, share): each country's share of a year's records."""
    counts = country_year_counts(patents)
    total = F.sum("n_patents").over(Window.partitionBy("gyear"))
    return counts.select("gyear", "country", "n_patents", (F.col("n_patents") / total).alias("share"))


def class_year_counts(patents: DataFrame) -> DataFrame:
    """(cat, subcat, gyear, n_rows, n_patents): rows and distinct patents per class and year."""
    return (patents.groupBy("cat", "subcat", "gyear")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patent").alias("n_patents")))


def orphan_country_codes(patents: DataFrame, names: DataFrame) -> DataFrame:
    """(country, n_patents): codes used by records that the lookup lacks."""
    counts = patents.groupBy(country_code("country").alias("country")).agg(F.count(F.lit(1)).alias("n_patents"))
    return counts.join(names.select("country"), "country", "left_anti")


def repeated_records(patents: DataFrame) -> DataFrame:
    """(patent, n_rows, n_versions) for patent numbers with two or more record rows.

    Versions are distinct whole rows; grouping treats null as equal to null.
    The repeated patent numbers are found first with a partial count per
    patent; only their rows -- a small share -- are then grouped by all
    columns, so the full records are never shuffled.
    """
    repeated = (patents.groupBy("patent").agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") >= 2))
    rows = patents.join(repeated.select("patent"), "patent", "left_semi")
    versions = (rows.groupBy(*patents.columns).agg(F.count(F.lit(1)).alias("_k"))
                .groupBy("patent").agg(F.count(F.lit(1)).alias("n_versions")))
    return repeated.join(versions, "patent").select("patent", F.col("n_rows").cast("bigint"), "n_versions")
