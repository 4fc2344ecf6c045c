"""Laws that hold for any input, checked on generated citation tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citeline.operators import citations
from citeline.sources.blobs import slice_bytes

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=40))
edge_lists = st.lists(st.tuples(ids, ids), min_size=0, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=edge_lists)
def test_counts_sum_to_edges_and_match_lists(spark, rows):
    edges = spark.createDataFrame(rows, "citing bigint, cited bigint")
    counts = citations.citation_counts(edges)
    n_valid = sum(1 for a, b in rows if a is not None and b is not None)
    total = counts.agg(F.sum("n_citations")).first()[0] or 0
    assert total == n_valid
    lengths = citations.list_lengths(citations.citing_blocks(edges))
    assert sorted(map(tuple, lengths.collect())) == sorted(map(tuple, counts.collect()))


@SETTINGS
@given(rows=edge_lists)
def test_inverting_twice_is_identity(spark, rows):
    edges = spark.createDataFrame(rows, "citing bigint, cited bigint")
    once = [tuple(r) for r in citations.invert_edges(edges).collect()]
    assert sorted(once, key=str) == sorted(((b, a) for a, b in rows), key=str)
    again = citations.invert_edges(spark.createDataFrame(once, "citing bigint, cited bigint"))
    assert sorted((tuple(r) for r in again.collect()), key=str) == sorted(rows, key=str)


@SETTINGS
@given(data=st.binary(max_size=300), cut=st.integers(min_value=0, max_value=100))
def test_adjacent_slices_concatenate(spark, data, cut):
    files = spark.createDataFrame([("f", data)], "path string, content binary")
    left = bytes(slice_bytes(files, 0, cut).first()["slice"])
    right = bytes(slice_bytes(files, cut, 100 - cut).first()["slice"])
    assert left + right == data


def test_results_do_not_depend_on_partitioning(spark, sf001):
    edges = spark.read.parquet(f"{sf001}/cite_edges.parquet")
    a = citations.citation_counts(edges.repartition(1))
    b = citations.citation_counts(edges.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
