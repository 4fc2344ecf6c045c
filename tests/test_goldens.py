"""Worked examples recorded with the original jobs."""

from citeline.operators import citations, summaries
from citeline.schemas import PATENT_RECORDS


def patents(spark, rows):
    """Patent records with only some columns filled; the rest are null."""
    names = PATENT_RECORDS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, PATENT_RECORDS)


def test_patent_1000089_has_ten_citations(spark):
    citers = [5395228, 5544405, 5503546, 5505610, 5277853, 5571464, 5540869, 5505607, 5505611, 5807591]
    edges = spark.createDataFrame([(c, 1000089) for c in citers], "citing bigint, cited bigint")
    assert citations.citation_counts(edges).collect()[0]["n_citations"] == 10
    lists = citations.citing_blocks(edges).collect()
    assert [c for r in sorted(lists, key=lambda r: r["block"]) for c in r["citing_list"]] == sorted(citers)
    assert citations.list_lengths(citations.citing_blocks(edges)).collect()[0]["n_citations"] == 10


def test_spain_average_claims_is_eight(spark):
    claims = [0, 9, 3, 6, 9, 0, 17, 14, 6, 3, 6, 18, 5, 0, 30, 3, 19, 4]
    rows = [{"patent": i, "gyear": 1970, "country": '"ES"', "claims": "" if c == 0 else str(c)}
            for i, c in enumerate(claims)]
    out = summaries.country_avg_claims(patents(spark, rows)).collect()
    assert [(r["country"], r["avg_claims"]) for r in out] == [("ES", 8)]


def test_spain_yearly_counts(spark):
    years = [1969, 1970, 1978, 1979, 1980, 1982, 1987, 1988, 1989, 1999] + [1976, 1977, 1994, 1995] * 2
    rows = [{"patent": i, "gyear": y, "country": '"ES"'} for i, y in enumerate(years)]
    out = summaries.country_year_counts(patents(spark, rows)).orderBy("gyear").collect()
    assert len(out) == 14
    assert (out[0]["country"], out[0]["gyear"], out[0]["n_patents"]) == ("ES", 1969, 1)
    assert sum(r["n_patents"] for r in out) == 18


def test_timeline_format(spark):
    rows = ([{"patent": i, "gyear": 1963, "country": '"ES"'} for i in range(26)]
            + [{"patent": 100 + i, "gyear": 1964, "country": '"ES"'} for i in range(19)]
            + [{"patent": 200 + i, "gyear": 1965, "country": '"ES"'} for i in range(49)])
    out = summaries.country_timeline(patents(spark, rows)).collect()
    assert out[0]["timeline"] == "1963->26;1964->19;1965->49"
