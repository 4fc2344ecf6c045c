"""Where knowledge flows: citations within a country, and research close to each assignee's own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeline.functions.parsing import country_code
from citeline.operators.citations import valid_edges


def citation_localization(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(country, n_citations, n_domestic, n_expected, localization) for every cited country.

    Every citation is paired with each record of both its patents.
    ``n_expected`` is what the cited country would get if the citing patents
    were drawn from all patents of their technology subcategory and grant year, so
    ``localization`` above 1 means more citations from home than that.

    Citations are counted per cited patent and kind of citing patent before
    they meet the cited record, so a patent cited by very many others is a
    few thousand rows by then.
    """
    records = patents.select("patent", "subcat", "gyear", country_code("country").alias("country"))
    kind = ["subcat", "gyear"]
    shares = (records.groupBy(*kind, "country").agg(F.count("*").alias("own"))
              .join(records.groupBy(*kind).agg(F.count("*").alias("every")), kind)
              .select(*kind, "country", (F.col("own") / F.col("every")).alias("share")))
    citing = records.select(F.col("patent").alias("citing"), *kind, F.col("country").alias("citing_country"))
    cited = records.select(F.col("patent").alias("cited"), "country")
    by_kind = (valid_edges(edges).join(citing, "citing")
               .groupBy("cited", *kind, "citing_country").agg(F.count("*").alias("n"))
               .join(cited, "cited")
               .groupBy("country", *kind).agg(
                   F.sum("n").alias("n"),
                   F.sum(F.when(F.col("country") == F.col("citing_country"), F.col("n")).otherwise(0)).alias("home")))
    expected = F.sum(F.col("n") * F.coalesce("share", F.lit(0.0)))
    return (by_kind.join(shares, [*kind, "country"], "left").groupBy("country")
            .agg(F.sum("n").alias("n_citations"), F.sum("home").alias("n_domestic"), expected.alias("n_expected"))
            .withColumn("localization", F.try_divide("n_domestic", "n_expected")))


def spillover_pool(patents: DataFrame) -> DataFrame:
    """(assignee, n_patents, spillover_pool): other assignees' patents, weighted by closeness of technology.

    Closeness is the cosine of two assignees' patent counts per class.  The
    sum over all other assignees splits into one sum per class, which every
    assignee then reads for its own classes: no two assignees are ever paired.
    Records without an assignee are left out and repeated records count once.
    """
    held = (patents.where("assignee IS NOT NULL").select("assignee", "nclass", "patent").distinct()
            .groupBy("assignee", "nclass").agg(F.count("*").alias("x")))
    totals = held.groupBy("assignee").agg(
        F.sum("x").alias("n_patents"), F.sqrt(F.sum(F.col("x").cast("double") * F.col("x"))).alias("norm"))
    parts = held.join(totals, "assignee").withColumn("part", F.col("x") / F.col("norm"))
    per_class = parts.groupBy("nclass").agg(F.sum(F.col("part") * F.col("n_patents")).alias("pull"))
    return (parts.join(per_class, "nclass")
            .groupBy("assignee", "n_patents").agg(F.sum(F.col("part") * F.col("pull")).alias("all"))
            .select("assignee", "n_patents", F.greatest(F.col("all") - F.col("n_patents"), F.lit(0.0)).alias("spillover_pool")))
