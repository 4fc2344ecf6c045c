"""Citations paired with the records of their citing and cited patents.

A citation row is paired with every record row of each end, so repeated
records count again.  Record tables are first collapsed to
(patent, attribute, multiplicity).  Citation rows join those as they are and
are aggregated right after, as early as the attribute allows: the second join
sees the most cited patent as one row per attribute value, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeline.functions.parsing import country_code
from citeline.operators.citations import citation_counts, valid_edges


def record_attr(patents: DataFrame, attr, name: str) -> DataFrame:
    """(patent, <name>, r): each patent's attribute values with their record counts."""
    return patents.groupBy("patent", attr.alias(name)).agg(F.count(F.lit(1)).alias("r"))


def country_pair_citations(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(citing_country, cited_country, n_citations) over all record pairings."""
    cc = record_attr(patents, country_code("country"), "citing_country")
    dc = record_attr(patents, country_code("country"), "cited_country")
    step = (valid_edges(edges).join(cc.withColumnRenamed("patent", "citing"), "citing")
            .groupBy("citing_country", "cited").agg(F.sum("r").alias("w")))
    return (step.join(dc.withColumnRenamed("patent", "cited"), "cited")
            .groupBy("citing_country", "cited_country")
            .agg(F.sum(F.col("w") * F.col("r")).cast("bigint").alias("n_citations")))


def cohort_impact(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """Citations of every patent against those of its technology category and grant year.

    One row per distinct (patent, cat, gyear): n_citations, cohort_mean,
    impact (n_citations / cohort_mean; null for a cohort without citations)
    and share_above, the share of the cohort with more citations.  Cohorts are
    ranked over their distinct citation counts, so no task sorts a whole one.
    """
    counts = citation_counts(edges).withColumnRenamed("cited", "patent")
    rows = (patents.select("patent", "cat", "gyear").distinct().join(counts, "patent", "left")
            .withColumn("n_citations", F.coalesce("n_citations", F.lit(0).cast("bigint"))))
    levels = rows.groupBy("cat", "gyear", "n_citations").agg(F.count(F.lit(1)).alias("size"))
    cohort = Window.partitionBy("cat", "gyear")
    above = cohort.orderBy(F.col("n_citations").desc()).rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("size").over(cohort)
    stats = levels.select(
        F.col("cat").alias("c"), F.col("gyear").alias("y"), F.col("n_citations").alias("level"),
        (F.sum(F.col("n_citations") * F.col("size")).over(cohort) / size).alias("cohort_mean"),
        (F.coalesce(F.sum("size").over(above), F.lit(0)) / size).alias("share_above"))
    same = F.col("cat").eqNullSafe(F.col("c")) & F.col("gyear").eqNullSafe(F.col("y"))
    return rows.join(stats, same & (F.col("n_citations") == F.col("level"))).select(
        "patent", "cat", "gyear", "n_citations", "cohort_mean",
        F.when(F.col("cohort_mean") > 0, F.col("n_citations") / F.col("cohort_mean")).alias("impact"), "share_above")


def citation_lag_histogram(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(lag_years, n_citations): citing record's gyear minus cited record's gyear."""
    cy = record_attr(patents, F.col("gyear"), "citing_year")
    dy = record_attr(patents, F.col("gyear"), "cited_year")
    step = (valid_edges(edges).join(cy.withColumnRenamed("patent", "citing"), "citing")
            .groupBy("citing_year", "cited").agg(F.sum("r").alias("w")))
    return (step.join(dy.withColumnRenamed("patent", "cited"), "cited")
            .groupBy((F.col("citing_year") - F.col("cited_year")).cast("int").alias("lag_years"))
            .agg(F.sum(F.col("w") * F.col("r")).cast("bigint").alias("n_citations")))


def citations_made_by_year(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(gyear, n_citations, n_unrecorded): citations made per citing year, and those to
    cited numbers without any record."""
    cy = record_attr(patents, F.col("gyear"), "gyear")
    step = (valid_edges(edges).join(cy.withColumnRenamed("patent", "citing"), "citing")
            .groupBy("gyear", "cited").agg(F.sum("r").alias("w")))
    known = patents.select(F.col("patent").alias("cited")).distinct().withColumn("_known", F.lit(True))
    j = step.join(known, "cited", "left")
    return (j.groupBy("gyear")
            .agg(F.sum("w").cast("bigint").alias("n_citations"),
                 F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("w"))), F.lit(0))
                 .cast("bigint").alias("n_unrecorded")))


def _diversity(weighted: DataFrame, key: str, n_name: str, index_name: str) -> DataFrame:
    """1 - sum of squared class shares per ``key`` from (key, class, k) rows."""
    per_class = weighted.groupBy(key, "cls").agg(F.sum("k").alias("k"))
    agg = per_class.groupBy(key).agg(F.sum("k").alias("n"), F.sum(F.col("k").cast("double") * F.col("k")).alias("s"))
    return agg.select(key, F.col("n").cast("bigint").alias(n_name),
                      (F.lit(1.0) - F.col("s").cast("double")
                       / (F.col("n").cast("double") * F.col("n").cast("double"))).alias(index_name))


def generality_index(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(cited, n_classified, generality): spread of a patent's citations over citing classes."""
    cls = record_attr(patents, F.col("nclass"), "cls").withColumnRenamed("patent", "citing")
    w = valid_edges(edges).join(cls, "citing").select("cited", "cls", F.col("r").alias("k"))
    return _diversity(w, "cited", "n_classified", "generality")


def originality_index(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(citing, n_classified, originality): spread of a patent's references over cited classes.

    Citations go to their citing patent's task before they are summed.  Where
    the join leaves them, those of a very popular patent stand together, each
    from another citing patent: sums there would hold one entry per citation,
    and so would a sort, hence the join by hashing the few records of a task.
    """
    cls = record_attr(patents, F.col("nclass"), "cls").withColumnRenamed("patent", "cited").hint("shuffle_hash")
    w = valid_edges(edges).join(cls, "cited").select("citing", "cls", F.col("r").alias("k")).repartition("citing")
    return _diversity(w, "citing", "n_classified", "originality")


def made_and_received(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-patent counts of citation rows made (as citing) and received (as cited)."""
    e = valid_edges(edges)
    made = e.groupBy(F.col("citing").alias("patent")).agg(F.count(F.lit(1)).alias("made"))
    received = e.groupBy(F.col("cited").alias("patent")).agg(F.count(F.lit(1)).alias("received"))
    return made, received


def citation_totals_audit(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(gyear, n_rows, n_cmade_agree, n_creceive_agree): stored totals against counted ones."""
    made, received = made_and_received(edges)
    j = (patents.select("patent", "gyear", "cmade", "creceive")
         .join(made, "patent", "left").join(received, "patent", "left"))
    made_n = F.coalesce("made", F.lit(0))
    recv_n = F.coalesce("received", F.lit(0))
    return (j.groupBy("gyear")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("cmade").isNotNull() & (F.col("cmade") == made_n)).cast("bigint").alias("n_cmade_agree"),
                 F.count_if(F.col("creceive").isNotNull() & (F.col("creceive") == recv_n)).cast("bigint").alias("n_creceive_agree")))


def country_year_citations_received(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(country, gyear, n_patents, n_citations): citations received by each country-year's records."""
    counts = citation_counts(edges).withColumnRenamed("cited", "patent")
    j = patents.select("patent", country_code("country").alias("country"), "gyear").join(counts, "patent", "left")
    return (j.groupBy("country", "gyear")
            .agg(F.count(F.lit(1)).alias("n_patents"),
                 F.coalesce(F.sum("n_citations"), F.lit(0)).cast("bigint").alias("n_citations")))


def uncited_share_by_year(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(gyear, n_patents, n_uncited, share_uncited) over record rows."""
    cited = (edges.where(F.col("citing").isNotNull() & F.col("cited").isNotNull())
             .select(F.col("cited").alias("patent")).distinct().withColumn("_cited", F.lit(True)))
    j = patents.select("patent", "gyear").join(cited, "patent", "left")
    agg = j.groupBy("gyear").agg(F.count(F.lit(1)).alias("n_patents"),
                                 F.count_if(F.col("_cited").isNull()).cast("bigint").alias("n_uncited"))
    return agg.withColumn("share_uncited", F.col("n_uncited") / F.col("n_patents"))


def unknown_cited_patents(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(cited, n_citations) for cited numbers that have no record."""
    return citation_counts(edges).join(patents.select(F.col("patent").alias("cited")), "cited", "left_anti")


def assignee_members(patents: DataFrame) -> DataFrame:
    """(patent, assignee): distinct non-null memberships."""
    return patents.where(F.col("assignee").isNotNull()).select("patent", "assignee").distinct()


def assignee_self_citations(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(assignee, n_made, n_self): citations made by an assignee's patents and those to itself."""
    members = assignee_members(patents)
    made = (valid_edges(edges).join(members.withColumnRenamed("patent", "citing"), "citing")
            .groupBy("assignee", "cited").agg(F.count(F.lit(1)).alias("w")))
    own = members.withColumnRenamed("patent", "cited").withColumn("_own", F.lit(True))
    j = made.join(own, ["assignee", "cited"], "left")
    return (j.groupBy("assignee")
            .agg(F.sum("w").cast("bigint").alias("n_made"),
                 F.coalesce(F.sum(F.when(F.col("_own"), F.col("w"))), F.lit(0)).cast("bigint").alias("n_self"))
            .where(F.col("n_made") > 0))


def assignee_h_index(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """(assignee, n_patents, h_index) over the citations each assignee's patents receive.

    Uses a histogram of citation counts per assignee rather than a list of
    its patents: with N_c the number of patents cited at least c times,
    h = max over distinct counts c of min(c, N_c).  A large assignee costs
    one row per distinct count value, not one per patent.
    """
    counts = citation_counts(edges).withColumnRenamed("cited", "patent")
    per_patent = (assignee_members(patents).join(counts, "patent", "left")
                  .select("assignee", F.coalesce("n_citations", F.lit(0)).alias("c")))
    hist = per_patent.groupBy("assignee", "c").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("assignee").orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("at_least", F.sum("k").over(w))
    return (hist.groupBy("assignee")
            .agg(F.sum("k").cast("bigint").alias("n_patents"),
                 F.max(F.least("c", "at_least")).cast("bigint").alias("h_index")))
