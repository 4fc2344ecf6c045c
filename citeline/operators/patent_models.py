"""Learning from patent records: groups of similar patents, and which ones will be cited often."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeline.functions.parsing import claims_value, country_code
from citeline.operators.citations import citation_counts, valid_edges
from citeline.operators.graph import Scratch
from citeline.session import checkpoint_root

# Columns known when a patent is granted.  Citations received, generality,
# forward lags and the self-citation shares among citations received come later.
KNOWN_AT_GRANT = ["cmade", "ratiocit", "original", "bckgtlag", "selfctub", "selfctlb"]
CATEGORIES = range(1, 7)


def one_record(patents: DataFrame) -> DataFrame:
    """One row per patent: of records that differ, the smallest in column order."""
    rest = [c for c in patents.columns if c != "patent"]
    return patents.groupBy("patent").agg(F.min(F.struct(*rest)).alias("r")).select("patent", "r.*")


def _log(value: Column) -> Column:
    """The logarithm of one more than ``value``; missing and negative values count as 0."""
    return F.log1p(F.greatest(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0)))


def _indicator(test: Column) -> Column:
    return F.coalesce(test, F.lit(False)).cast("double")


def feature_clusters(patents: DataFrame, edges: DataFrame, groups: int = 20, seed: int = 11) -> DataFrame:
    """(patent, cluster, distance): patents grouped by claims, technology category, grant year and citations.

    Claims and citations made and received enter as logarithms; every feature is
    scaled to unit variance, then grouped around centres chosen by parallel
    k-means seeding.  Clusters are numbered from 0 by falling size, and
    ``distance`` is how far a patent lies from its centre.  There is one row per
    patent.  The rows are dealt to tasks by patent number and sorted there, so
    reruns on the same cluster settings agree.
    """
    spark = patents.sparkSession
    scratch = Scratch(spark)
    made = valid_edges(edges).groupBy(F.col("citing").alias("patent")).agg(F.count("*").alias("made"))
    received = citation_counts(edges).withColumnRenamed("cited", "patent")
    features = {"claims_f": _log(claims_value("claims")), "year_f": F.coalesce(F.col("gyear").cast("double"), F.lit(0.0)),
                "made_f": _log(F.col("made")), "received_f": _log(F.col("n_citations")),
                **{f"cat{c}_f": _indicator(F.col("cat") == c) for c in CATEGORIES}}
    rows = (one_record(patents.select("patent", "claims", "gyear", "cat"))
            .join(made, "patent", "left").join(received, "patent", "left")
            .select("patent", *(value.alias(name) for name, value in features.items())))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = scratch.cut(rows.repartition(tasks, "patent").sortWithinPartitions("patent"))
    if rows.isEmpty():
        return rows.select("patent", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    vectors = VectorAssembler(inputCols=list(features), outputCol="raw").transform(rows)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    model = KMeans(k=groups, seed=seed, maxIter=40, predictionCol="found").fit(scaled)
    sizes = model.summary.clusterSizes
    place = {c: i for i, c in enumerate(sorted(range(len(sizes)), key=lambda c: (-sizes[c], c)))}
    centres = F.array(*(F.array(*(F.lit(float(x)) for x in centre)) for centre in model.clusterCenters()))
    gaps = F.zip_with(vector_to_array("features"), F.get(centres, F.col("found")), lambda a, b: (a - b) * (a - b))
    return model.transform(scaled).select(
        "patent", F.get(F.array(*(F.lit(place[c]) for c in range(len(sizes)))), F.col("found")).alias("cluster"),
        F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x)).alias("distance"))


def highly_cited(patents: DataFrame, edges: DataFrame, least: int = 10, held_out: float = 0.25, trees: int = 30,
                 seed: int = 5) -> DataFrame:
    """(patent, gyear, held_out, highly_cited, score): the chance that a patent gets ``least`` citations or more.

    Boosted trees learn from the older patents; the newest ones, about the
    share ``held_out``, are only scored.  Features are what a record states at
    grant: claims, category, subcategory, country, kind of assignee, years from
    application to grant, and the measures of the references it makes.  Nothing that later
    citations decide is among them, nor is the grant year, which the
    trees could not carry over to newer patents.  There is one row per patent.
    """
    spark = patents.sparkSession
    checkpoint_root(spark)  # the fit cuts its lineage there
    scratch = Scratch(spark)
    country = country_code("country")
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(-1.0))
    # How many patents its country holds is a number of bounded size, whatever the list of countries.
    record = one_record(patents.select("patent", "gyear", "appyear", "country", "assignee", "asscode", "claims", "cat",
                                       "subcat", *KNOWN_AT_GRANT))
    share = record.groupBy("country").agg(F.count("*").alias("from_country"))
    features = {"claims_f": _log(claims_value("claims")), "subcat_f": number("subcat"), "asscode_f": number("asscode"),
                "country_f": _log(F.col("from_country")), "unnamed_f": _indicator(country == ""),
                "owned_f": _indicator(F.col("assignee").isNotNull()),
                "wait_f": F.coalesce((F.col("gyear") - F.col("appyear")).cast("double"), F.lit(-1.0)),
                **{f"cat{c}_f": _indicator(F.col("cat") == c) for c in CATEGORIES},
                **{f"{name}_f": F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(-1.0)), F.lit(-1.0))
                   for name in KNOWN_AT_GRANT}}
    received = citation_counts(edges).withColumnRenamed("cited", "patent")
    rows = scratch.cut(record.join(share, "country", "left").join(received, "patent", "left").select(
        "patent", "gyear", (F.coalesce("n_citations", F.lit(0)) >= least).cast("int").alias("highly_cited"),
        *(value.alias(name) for name, value in features.items())))
    years = [(r["gyear"], r["n"]) for r in rows.groupBy("gyear").agg(F.count("*").alias("n"))
             .where("gyear IS NOT NULL").orderBy("gyear").collect()]  # one row per grant year
    total, seen, first_new = sum(n for _, n in years), 0, None
    for year, n in years:
        if seen >= (1 - held_out) * total and seen:
            first_new = year
            break
        seen += n
    is_new = F.lit(False) if first_new is None else F.coalesce(F.col("gyear") >= first_new, F.lit(False))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows.withColumn("held_out", is_new))
    older = vectors.where("NOT held_out")
    out = ["patent", "gyear", "held_out", "highly_cited"]
    if older.select("highly_cited").distinct().count() < 2:  # all alike: there is nothing to tell apart
        rate = older.select(F.coalesce(F.avg("highly_cited"), F.lit(0.0))).scalar()
        return vectors.select(*out, rate.alias("score"))
    model = GBTClassifier(labelCol="highly_cited", maxDepth=4, maxIter=trees, stepSize=0.2, subsamplingRate=0.8,
                          minInstancesPerNode=20, seed=seed).fit(older)
    return model.transform(vectors).select(*out, vector_to_array("probability")[1].alias("score"))
