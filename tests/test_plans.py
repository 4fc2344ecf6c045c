"""Physical plans: pruned scans, partial aggregation, no Python in built-in jobs."""

import pytest

from citeline.operators import linkage
from citeline.plans import reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["citation_counts", "citation_join_report", "country_claims_average",
                                  "country_pair_citations", "claims_median_by_country", "legacy_list_lengths",
                                  "delivery_quarantine", "book_word_count", "assignee_h_index"])
def test_no_python_evaluation(spark, sf001, name, tmp_path):
    fn = getattr(reports, name)
    df = fn(spark, sf001, out=str(tmp_path / "o")) if name == "citation_join_report" else fn(spark, sf001)
    p = plan_of(df)
    assert "Python" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_counts_aggregate_partially_and_prune(spark, sf001):
    df = reports.citation_counts(spark, sf001)
    p = plan_of(df)
    assert "partial_count" in p
    df.collect()
    assert "ReadSchema: struct<citing:bigint,cited:bigint>" in p


def test_claims_scan_reads_only_used_columns(spark, sf001):
    df = reports.country_claims_average(spark, sf001)
    p = plan_of(df)
    assert "ReadSchema: struct<country:string,claims:string>" in p


def test_citations_are_shuffled_once_before_they_shrink(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan_of(reports.generality_index(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # citations: by citing patent, then summed by class and by cited patent; records: summed, then joined
    assert p.count("Exchange hashpartitioning") == 5


def test_references_meet_at_their_citing_patent_before_they_are_summed(spark):
    edges = spark.createDataFrame([(10, 1), (10, 2), (11, 1), (11, 1)], "citing long, cited long")
    patents = spark.createDataFrame([(1, 5), (2, 6)], "patent long, nclass int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = linkage.originality_index(edges, patents)
        p = plan_of(found)
        assert sorted(map(tuple, found.collect())) == [(10, 2, 0.5), (11, 2, 0.0)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Sums right after the join would hold an entry for every citation of a popular patent.
    above = p[:p.index("Join")]
    assert "HashAggregate" not in above[above.rindex("Exchange"):]
    assert "SortMergeJoin" not in p


def test_patent_filter_is_pushed_down(spark, sf001):
    from pyspark.sql import functions as F
    df = reports.citation_counts(spark, sf001).where(F.col("cited") == 3318501)
    p = plan_of(df)
    assert "EqualTo(cited,3318501)" in p
