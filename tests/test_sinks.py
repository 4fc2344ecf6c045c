"""What the jobs write: formats, file layout, refusal to overwrite, reruns."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from citeline.operators.citations import citation_counts, citing_blocks
from citeline.plans import ingest, reports


def read_parts(path, opener=open):
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with opener(f, "rt", encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def test_citing_blocks_written_as_gzip_lines(spark, sf001, tmp_out):
    df = reports.citing_patents_blocks(spark, sf001, out=tmp_out)
    files = glob.glob(os.path.join(tmp_out, "part-*"))
    assert files and all(f.endswith(".gz") for f in files)
    lines = read_parts(tmp_out, gzip.open)
    expected = {(r["cited"], r["block"]): (r["citing_list"], r["row_counts"]) for r in
                citing_blocks(spark.read.parquet(f"{sf001}/cite_edges.parquet")).collect()}
    assert len(lines) == len(expected)
    for line in lines:
        cited, block, *lists = line.split("\t")
        assert tuple([int(x) for x in items.split(",")] for items in lists) == expected[int(cited), int(block)]
    assert df.count() == len(expected)
    with pytest.raises(Exception):
        reports.citing_patents_blocks(spark, sf001, out=tmp_out)


def test_results_are_what_was_written(spark, sf001, tmp_path):
    for name in ("inner_join_counts_by_year", "country_year_sorted_counts", "country_timeline"):
        out = str(tmp_path / name)
        df = getattr(reports, name)(spark, sf001, out=out)
        assert all(f.startswith(f"file://{out}/part-") for f in df.inputFiles()) and df.inputFiles()


def test_timeline_lines_in_country_order(spark, sf001, tmp_out):
    reports.country_timeline(spark, sf001, out=tmp_out)
    countries = [line.split("\t")[0] for line in read_parts(tmp_out)]
    assert len(countries) > 10 and countries == sorted(countries)


def test_sql_report_keeps_its_rows_after_another_load(spark, data_root):
    held = reports.sql_citation_report(spark, f"{data_root}/sf0.001")
    before = sorted(map(tuple, held.collect()))
    assert reports.sql_citation_report(spark, f"{data_root}/sf0.01").count() > len(before)
    assert sorted(map(tuple, held.collect())) == before


def test_counts_sinks(spark, sf001, tmp_path):
    edges = spark.read.parquet(f"{sf001}/cite_edges.parquet")
    expected = {r["cited"]: r["n_citations"] for r in citation_counts(edges).collect()}
    tab = str(tmp_path / "tab")
    reports.citation_counts_chained(spark, sf001, out=tab)
    assert {int(a): int(b) for a, b in (x.split("\t") for x in read_parts(tab))} == expected
    semi = str(tmp_path / "semi")
    reports.citation_counts_chained(spark, sf001, out=semi, sep=";")
    assert {int(a): int(b) for a, b in (x.split(";") for x in read_parts(semi))} == expected
    pig = str(tmp_path / "pig")
    reports.pig_citation_counts(spark, sf001, out=pig)
    assert {int(a): int(b) for a, b in (x.split(",") for x in read_parts(pig))} == expected


def test_text_order_files_follow_positions(spark, sf001, tmp_out):
    df = reports.citation_counts_text_order(spark, sf001, out=tmp_out)
    rows = sorted(df.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(len(rows)))
    assert [str(r["cited"]) for r in rows] == sorted(str(r["cited"]) for r in rows)
    assert read_parts(tmp_out) == [f"{r['cited']}\t{r['n_citations']}" for r in rows]


def test_country_lines_one_file_per_country_in_year_order(spark, sf001, tmp_out):
    df = reports.country_year_sorted_counts(spark, sf001, out=tmp_out)
    owner = {}
    for f in sorted(glob.glob(os.path.join(tmp_out, "part-*"))):
        years = {}
        for line in open(f, encoding="utf-8").read().splitlines():
            country, rest = line.split("\t")
            year, n = rest.split(" -> ")
            assert owner.setdefault(country, f) == f
            years.setdefault(country, []).append(int(year))
        assert all(v == sorted(v) for v in years.values())
    assert set(owner) == {r["country"] for r in df.collect()}
    ranks = df.where(F.col("year_rank") == 1).count()
    assert ranks == len(owner)


def test_ingest_and_upsert_are_rerun_safe(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    first = sorted(map(tuple, ingest.ingest_cite_delivery(spark, sf001, root=root).collect()))
    second = sorted(map(tuple, ingest.ingest_cite_delivery(spark, sf001, root=root).collect()))
    assert first == second
    # The same lines delivered again under a new id add nothing.
    repeat = ingest.ingest_cite_delivery(spark, sf001, root=root, delivery_id="resent")
    assert repeat.count() == 0
    store = ingest.CitationStore(spark, spark.read.parquet(f"{sf001}/cite_edges.parquet"), root)
    merged = store.read()
    assert merged.count() == spark.read.parquet(f"{sf001}/cite_edges.parquet").count() + len(first)
    croot = str(tmp_path / "counts")
    once = sorted(map(tuple, ingest.citation_counts_upsert(spark, sf001, root=croot).collect()))
    twice = sorted(map(tuple, ingest.citation_counts_upsert(spark, sf001, root=croot).collect()))
    assert once == twice
    assert len(glob.glob(os.path.join(croot, "base-*", "increments", "delivery=*"))) == 1
