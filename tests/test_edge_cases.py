"""Boundary cases of the operators: nulls, repeats, junk and empty input."""

import pytest
from citeline.operators import citations, linkage, summaries
from citeline.sources.blobs import slice_bytes
from test_goldens import patents


def test_duplicates_self_loops_and_nulls(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 3), (None, 2), (4, None)], "citing bigint, cited bigint")
    counts = {r["cited"]: r["n_citations"] for r in citations.citation_counts(edges).collect()}
    assert counts == {2: 2, 3: 1}
    lists = {r["cited"]: (r["citing_list"], r["row_counts"]) for r in citations.citing_blocks(edges).collect()}
    assert lists == {2: ([1], [2]), 3: ([3], [1])}
    assert citations.invert_edges(edges).count() == 5


def test_hot_patent_is_spread_over_bounded_rows(spark):
    citers = spark.range(0, 1_000_000, 4).selectExpr("id AS citing", "7L AS cited")
    often = spark.range(300_000).selectExpr("5L AS citing", "7L AS cited")
    rows = citations.citing_blocks(citers.union(often)).orderBy("block").collect()
    assert [r["block"] for r in rows] == list(range(10))
    assert [x for r in rows for x in r["citing_list"]] == sorted([5, *range(0, 1_000_000, 4)])
    assert sum(n for r in rows for n in r["row_counts"]) == 550_000 and rows[0]["row_counts"][2] == 300_000


def test_class_shares_of_four_billion_citations(spark):
    weighted = spark.createDataFrame([(1, "a", 4_000_000_000), (1, "b", 4_000_000_000)], "cited bigint, cls string, k bigint")
    assert linkage._diversity(weighted, "cited", "n", "index").first()["index"] == 0.5


def test_claims_average_empty_input(spark):
    assert summaries.country_avg_claims(patents(spark, [])).count() == 0


def test_median_is_lower_median(spark):
    rows = [{"patent": i, "gyear": 1970, "country": '"AA"', "claims": str(c)} for i, c in enumerate([5, 1, 3, 9])]
    out = summaries.claims_median(patents(spark, rows)).collect()
    assert [(r["country"], r["n"], r["median_claims"]) for r in out] == [("AA", 4, 3)]


def test_year_coverage_boundary(spark):
    rows = ([{"patent": i, "gyear": 1960 + i, "country": '"AA"'} for i in range(4)]
            + [{"patent": 100 + i, "gyear": 1960 + i, "country": '"BB"'} for i in range(5)])
    out = summaries.year_coverage(patents(spark, rows)).collect()[0]
    assert (out["n_below"], out["n_at_least"]) == (1, 1)


def test_byte_slices(spark):
    files = spark.createDataFrame([("f", bytes(range(11)))], "path string, content binary")

    def cut(s, p):
        return bytes(slice_bytes(files, s, p).collect()[0]["slice"])

    assert cut(50, 50) == bytes(range(5, 11))
    assert cut(90, 50) == bytes(range(9, 11))
    assert cut(150, 10) == b""
    assert cut(0, 100) == bytes(range(11))
    with pytest.raises(ValueError):
        cut(-1, 10)


def test_legacy_list_lines(spark):
    lines = spark.createDataFrame(
        [("f", 1, "7\t1,2,3"), ("f", 2, "7\t1, 2,"), ("f", 3, "7\t"), ("f", 4, "P7\t1"),
         ("f", 5, "7\t1,x"), ("f", 6, "no tab"), ("f", 7, " 8 \t5,5")], "file string, line_no bigint, value string")
    out = {r["line_no"]: (r["cited"], r["n_items"]) for r in citations.legacy_list_lengths(lines).collect()}
    assert out == {1: (7, 3), 2: (7, 2), 3: (7, 0), 7: (8, 2)}


def test_text_order_against_numeric(spark):
    df = spark.createDataFrame([(9,), (10,), (100,)], "k bigint")
    from citeline.operators.sorting import order_by
    assert [r["k"] for r in order_by(df, ["k"]).collect()] == [9, 10, 100]
    assert [r["k"] for r in order_by(df, ["k"], as_text=True).collect()] == [10, 100, 9]


def test_delivery_validation(spark):
    from citeline.operators.quality import check_delivery, delivery_typed_rows
    # Made-up delivery lines covering each validation rule.
    values = ['"CITING","CITED"', "-5,7", "12;34", "1,2,3", "9223372036854775808,5", " 12 , 34 ",
              '"12","34"', "", "0,5", "5,6\r", "١٢,5", "7.0,5", "  ", "8,-9"]
    lines = spark.createDataFrame([("d", i + 1, v) for i, v in enumerate(values)],
                                  "file string, line_no bigint, value string")
    checked = {r["line_no"]: (r["valid"], r["citing"], r["cited"]) for r in check_delivery(lines).collect()}
    assert 1 not in checked
    valid = {k: (a, b) for k, (ok, a, b) in checked.items() if ok}
    assert valid == {6: (12, 34), 7: (12, 34), 10: (5, 6)}
    typed = {r["line_no"]: (r["citing"], r["cited"]) for r in delivery_typed_rows(lines).collect()}
    assert typed[2] == (-5, 7)
    assert typed[3] == (None, None)
    assert typed[4] == (1, 2)
    assert typed[5] == (None, 5)
    assert typed[14] == (8, -9)
    assert 8 not in typed and 13 not in typed


def test_sample_is_reproducible_and_sized(spark, sf001):
    from citeline.operators.ranking import sample_rows
    edges = spark.read.parquet(f"{sf001}/cite_edges.parquet")
    a = sorted(map(tuple, sample_rows(edges, 0.01, 7).collect()), key=str)
    b = sorted(map(tuple, sample_rows(spark.read.parquet(f"{sf001}/cite_edges.parquet"), 0.01, 7).collect()), key=str)
    assert a == b
    n = edges.count()
    assert abs(len(a) - n * 0.01) <= 4 * (n * 0.01 * 0.99) ** 0.5
    made = spark.createDataFrame([(i, i) for i in range(1000)], "citing bigint, cited bigint")
    assert sample_rows(made, 0.5, 1).count() == sample_rows(made, 0.5, 1).count()
