"""Citation, patent and corpus reports over a folder of tables.

Table names: ``patent_records``, ``cite_edges``, ``cite_delivery_lines``,
``cited_by_lines``, ``country_names``, ``book_lines``, ``raw_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeline.functions.parsing import regex_literal

from citeline.operators import citations, flows, joins, linkage, measures, quality, ranking, records, summaries, text
from citeline.operators.sorting import secondary_sort, sort_records, validate_sort, with_position
from citeline.plans.common import output_path, table
from citeline.session import work_dir
from citeline.sources.blobs import file_checksums as checksums
from citeline.sources.blobs import slice_bytes
from citeline.sources.sequencefile import read_sequencefile, write_sequencefile
from citeline.sources.tables import load_table
from citeline.sources.text import read_text_lines, write_delimited, write_key_value_text, write_lines

# ---------------------------------------------------------------- citations


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of every cited patent."""
    return citations.citation_counts(table(spark, data_dir, "cite_edges"))


def invert_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every citation row reversed to (cited, citing)."""
    return citations.invert_edges(table(spark, data_dir, "cite_edges"))


def write_citing_blocks(blocks: DataFrame, path: str) -> None:
    """Write citing lists as gzip text: ``cited TAB block TAB a,b,c TAB rows of a,of b,of c``."""
    line = F.concat_ws("\t", F.col("cited").cast("string"), F.col("block").cast("string"),
                       citations.render_list("citing_list"), citations.render_list("row_counts"))
    write_lines(blocks.select(line.alias("value")), path, compression="gzip")


def read_citing_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The citing lists that :func:`write_citing_blocks` wrote."""
    parts = F.split(F.col("value"), "\t")
    numbers = [F.split(parts.getItem(i), ",").cast("array<bigint>") for i in (2, 3)]
    return read_text_lines(spark, path).select(
        parts.getItem(0).cast("bigint").alias("cited"), parts.getItem(1).cast("bigint").alias("block"),
        numbers[0].alias("citing_list"), numbers[1].alias("row_counts"))


def citing_patents_blocks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every cited patent's citing patents as gzip text, in blocks of bounded size; return them."""
    path = output_path(spark, "citing_patents_blocks", out)
    write_citing_blocks(citations.citing_blocks(table(spark, data_dir, "cite_edges")), path)
    return read_citing_blocks(spark, path)


def parse_count_lines(lines: DataFrame, sep: str) -> DataFrame:
    parts = F.split(F.col("value"), sep, 2)
    return lines.select(parts.getItem(0).cast("bigint").alias("cited"),
                        F.get(parts, 1).cast("bigint").alias("n_citations"))


def citation_counts_chained(spark: SparkSession, data_dir: str, out: str | None = None,
                            sep: str = "\t") -> DataFrame:
    """Write ``cited SEP n`` lines (tab by default); return the counts.

    The counts equal the citing-list lengths, but come directly from the
    edges, which shuffles one partial count per key and task instead of
    every citing number.
    """
    path = output_path(spark, "citation_counts_chained", out)
    counts = citations.citation_counts(table(spark, data_dir, "cite_edges"))
    write_key_value_text(counts, path, "cited", "n_citations", sep=sep)
    return parse_count_lines(read_text_lines(spark, path), regex_literal(sep))


def citation_counts_text_order(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Counts with their 0-based position in the text order of the patent number.

    Also writes ``cited TAB n`` lines in that order: files in name order,
    lines in file order.
    """
    path = output_path(spark, "citation_counts_text_order", out)
    counts = citations.citation_counts(table(spark, data_dir, "cite_edges"))
    ranked = with_position(counts, [F.col("cited").cast("string")])
    # Rows are already range-partitioned and sorted by position, so part
    # files in name order hold the lines in position order.
    write_key_value_text(ranked, path, "cited", "n_citations")
    return ranked.select("cited", "n_citations", "position")


def pig_citation_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the counts as ``cited,n`` lines with no header; return them."""
    path = output_path(spark, "pig_citation_counts", out)
    write_delimited(citations.citation_counts(table(spark, data_dir, "cite_edges")), path, sep=",")
    return parse_count_lines(read_text_lines(spark, path), ",")


def top_cited_patents(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most cited patents with rank 1..k."""
    return ranking.top_cited(table(spark, data_dir, "cite_edges"), k)


def duplicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation rows occurring more than once, with their count."""
    return quality.duplicate_edges(table(spark, data_dir, "cite_edges"))


def mutual_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct patents citing each other."""
    return quality.mutual_citations(table(spark, data_dir, "cite_edges"))


def approx_distinct_citers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct citing patents per cited patent."""
    return ranking.distinct_citers(table(spark, data_dir, "cite_edges"))


def approx_heavy_cited(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Patents receiving at least ``share`` of all citations."""
    return ranking.heavy_cited(table(spark, data_dir, "cite_edges"), share)


def edge_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the citation rows."""
    return ranking.sample_rows(table(spark, data_dir, "cite_edges"), fraction, seed)


# ---------------------------------------------------------- legacy lists


def legacy_list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item counts of the legacy citation-list lines, without rebuilding lists."""
    return citations.legacy_list_lengths(table(spark, data_dir, "cited_by_lines"))


def legacy_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, cited, n_citations) rows that differ between legacy-list and edge counts."""
    return records.diff_results(citations.legacy_counts(table(spark, data_dir, "cited_by_lines")),
                                citations.citation_counts(table(spark, data_dir, "cite_edges")),
                                "cited", "n_citations", "legacy_only", "edges_only")


# ------------------------------------------------------------- deliveries


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivery lines that fail validation."""
    return quality.delivery_quarantine(table(spark, data_dir, "cite_delivery_lines"))


def delivery_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivery lines read with a two-column integer schema; bad fields null."""
    return quality.delivery_typed_rows(table(spark, data_dir, "cite_delivery_lines"))


# ---------------------------------------------------------------- joins


def citation_join_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records and cited patents with country and count, defaults for a missing side.

    Writes ``patent,country,n`` lines ordered by patent number.
    """
    path = output_path(spark, "citation_join_report", out)
    report = joins.citation_report(table(spark, data_dir, "patent_records"),
                                   citations.citation_counts(table(spark, data_dir, "cite_edges")))
    write_delimited(report.orderBy("patent", "country", "n_citations"), path, sep=",")
    return read_report_lines(spark, path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """(patent, country, n_citations) from written report lines (country may hold commas)."""
    v = F.col("value")
    first = F.instr(v, ",")
    last_comma = F.length(v) - F.instr(F.reverse(v), ",") + 1
    return read_text_lines(spark, path).select(
        F.substring(v, F.lit(1), first - 1).cast("bigint").alias("patent"),
        F.substring(v, first + 1, last_comma - first - 1).alias("country"),
        F.substring(v, last_comma + 1, F.lit(1 << 30)).cast("bigint").alias("n_citations"))


def inner_join_counts_by_year(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cited patents that have a record, with country, year and count.

    Writes comma-separated lines ordered by year, then patent.
    """
    path = output_path(spark, "inner_join_counts_by_year", out)
    rows = joins.inner_join_counts(table(spark, data_dir, "patent_records"),
                                   citations.citation_counts(table(spark, data_dir, "cite_edges")))
    write_delimited(rows.orderBy("gyear", "patent", "country"), path, sep=",")
    line = r"(?s)^([^,]*),(.*),([^,]*),([^,]*)$"  # the country may hold commas
    patent, country, gyear, n = [F.regexp_extract("value", line, i) for i in range(1, 5)]
    return read_text_lines(spark, path).select(
        patent.cast("bigint").alias("patent"), country.alias("country"), gyear.try_cast("int").alias("gyear"),
        n.cast("bigint").alias("n_citations"))


def stored_outputs_report(spark: SparkSession, data_dir: str, lists_path: str | None = None,
                          packed_path: str | None = None, out: str | None = None) -> DataFrame:
    """The report of records and counts, joined from what earlier jobs have stored.

    ``lists_path`` holds written citing lists and ``packed_path`` the SequenceFile
    of records packed by country; the job that writes it runs first for each one
    not given.  Writes ``patent,country,n`` lines.
    """
    path = output_path(spark, "stored_outputs_report", out)
    if lists_path is None:
        lists_path = path + "-lists"
        citing_patents_blocks(spark, data_dir, lists_path)
    if packed_path is None:
        packed_path = path + "-packed"
        patents_by_country_sequencefile(spark, data_dir, packed_path)
    patents = records.unpack_patents_by_country(read_sequencefile(spark, packed_path))
    counts = citations.list_lengths(read_citing_blocks(spark, lists_path))
    write_delimited(joins.citation_report(patents, counts), path, sep=",")
    return read_report_lines(spark, path)


def legacy_outputs_report(spark: SparkSession, lists_path: str | list[str], packed_path: str, out: str | None = None) -> DataFrame:
    """The report of records and counts from an earlier run's outputs alone.

    ``lists_path`` holds text lines ``cited TAB citing,citing,...``, of which
    invalid ones are ignored, and ``packed_path`` the SequenceFile of records packed by
    country.  Writes ``patent,country,n`` lines ordered by patent number.
    """
    path = output_path(spark, "legacy_outputs_report", out)
    patents = records.unpack_patents_by_country(read_sequencefile(spark, packed_path))
    report = joins.citation_report(patents, citations.legacy_counts(read_text_lines(spark, lists_path)))
    write_delimited(report.orderBy("patent", "country", "n_citations"), path, sep=",")
    return read_report_lines(spark, path)


def sql_citation_report(spark: SparkSession, data_dir: str, table_root: str | None = None,
                        order_by: tuple[str, ...] = ("year", "country")) -> DataFrame:
    """Load ``cite`` and ``apat`` catalog tables (replacing their rows), then report in SQL."""
    root = table_root or work_dir(spark, "tables")
    load_table(spark, "cite", table(spark, data_dir, "cite_edges").select("citing", "cited"), f"{root}/cite")
    load_table(spark, "apat", table(spark, data_dir, "patent_records"), f"{root}/apat")
    return joins.sql_report(spark, "cite", "apat", order_by)


def tagged_citation_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation rows and patent-country rows in one relation, tagged by origin."""
    return records.citation_country_union(table(spark, data_dir, "cite_edges"),
                                          table(spark, data_dir, "patent_records"))


# ------------------------------------------------------------- patents


def patent_slim_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The four used patent columns, country unquoted, written as a Parquet table."""
    path = output_path(spark, "patent_slim_extract", out)
    records.slim_patents(table(spark, data_dir, "patent_records")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def patents_by_country_sequencefile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records re-keyed by country with value ``patent,gyear``, stored as a Text/Text SequenceFile."""
    path = output_path(spark, "patents_by_country_sequencefile", out)
    write_sequencefile(records.pack_patents_by_country(table(spark, data_dir, "patent_records")), path)
    return read_sequencefile(spark, path)


def country_year_sorted_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                               packed_path: str | None = None) -> DataFrame:
    """Patents per country and year from the packed country records.

    Writes ``country TAB gyear -> n`` lines with every country in exactly
    one file, years ascending.  ``packed_path`` names an existing
    SequenceFile of packed records; by default they are packed first.
    """
    path = output_path(spark, "country_year_sorted_counts", out)
    if packed_path is None:
        packed_path = path + "-packed"
        write_sequencefile(records.pack_patents_by_country(table(spark, data_dir, "patent_records")), packed_path)
    unpacked = records.unpack_patents_by_country(read_sequencefile(spark, packed_path))
    return write_country_year_counts(unpacked, path)


def write_country_year_counts(unpacked: DataFrame, path: str) -> DataFrame:
    """Count (country, gyear), write one file per country group, years ascending; return what was written."""
    counts = unpacked.groupBy("country", "gyear").agg(F.count(F.lit(1)).alias("n_patents"))
    laid_out = secondary_sort(counts, ["country"], ["country", "gyear"])
    line = F.format_string("%s\t%d -> %d", F.col("country"), F.col("gyear"), F.col("n_patents"))
    write_lines(laid_out.select(line.alias("value")), path)
    country, gyear, n = [F.regexp_extract("value", r"(?s)^(.*)\t(\S+) -> ([0-9]+)$", i) for i in range(1, 4)]
    written = read_text_lines(unpacked.sparkSession, path).select(
        country.alias("country"), gyear.try_cast("int").alias("gyear"), n.cast("bigint").alias("n_patents"))
    rank = F.row_number().over(Window.partitionBy("country").orderBy("gyear"))
    return written.withColumn("year_rank", rank)


def country_claims_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored mean claims per country; blanks count 0, junk is dropped."""
    return summaries.country_avg_claims(table(spark, data_dir, "patent_records"))


def claims_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose claims value is not a whole number."""
    return records.claims_rejects(table(spark, data_dir, "patent_records"))


def claims_median_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of claims per country."""
    return summaries.claims_median(table(spark, data_dir, "patent_records"))


def approx_claims_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of claims per country."""
    return summaries.claims_quantiles(table(spark, data_dir, "patent_records"))


def country_timeline(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One line per country: its name and ``year->n`` for every year, ascending.

    Writes ``country TAB name TAB timeline`` lines and returns what was written.
    """
    path = output_path(spark, "country_timeline", out)
    write_delimited(summaries.country_timeline(table(spark, data_dir, "patent_records"),
                                               table(spark, data_dir, "country_names")).orderBy("country"),
                    path, sep="\t")
    parts = F.split(F.col("value"), "\t")
    return read_text_lines(spark, path).select(
        *[parts.getItem(i).alias(name) for i, name in enumerate(["country", "name", "timeline"])])


def country_year_coverage(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Countries with patents in fewer than / at least ``threshold`` distinct years."""
    return summaries.year_coverage(table(spark, data_dir, "patent_records"), threshold)


def country_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly patent counts with country codes replaced by names where known."""
    counts = summaries.country_year_counts(table(spark, data_dir, "patent_records"))
    return joins.lookup_names(counts, table(spark, data_dir, "country_names"))


def country_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of every year's records."""
    return summaries.country_share_by_year(table(spark, data_dir, "patent_records"))


def class_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct patents per category, subcategory and year."""
    return summaries.class_year_counts(table(spark, data_dir, "patent_records"))


def orphan_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes used by records but missing from the lookup."""
    return summaries.orphan_country_codes(table(spark, data_dir, "patent_records"),
                                          table(spark, data_dir, "country_names"))


def repeated_patent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patent numbers with several record rows, and how many distinct versions."""
    return summaries.repeated_records(table(spark, data_dir, "patent_records"))


# --------------------------------------------- citations joined to records


def _edges_patents(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "cite_edges"), table(spark, data_dir, "patent_records")


def country_pair_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations from each country's patents to each country's patents."""
    return linkage.country_pair_citations(*_edges_patents(spark, data_dir))


def citation_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations per gap in grant years between citing and cited record."""
    return linkage.citation_lag_histogram(*_edges_patents(spark, data_dir))


def citations_made_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations made per citing year, and those reaching unrecorded numbers."""
    return linkage.citations_made_by_year(*_edges_patents(spark, data_dir))


def country_year_citations_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and citations received per country and year."""
    return linkage.country_year_citations_received(*_edges_patents(spark, data_dir))


def uncited_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records never cited, per year."""
    return linkage.uncited_share_by_year(*_edges_patents(spark, data_dir))


def unknown_cited_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cited numbers without a record, with their counts."""
    return linkage.unknown_cited_patents(*_edges_patents(spark, data_dir))


def citation_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, records whose stored citation totals agree with the citation table."""
    return linkage.citation_totals_audit(*_edges_patents(spark, data_dir))


def generality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each patent's citations over the classes of citing patents."""
    return linkage.generality_index(*_edges_patents(spark, data_dir))


def originality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each patent's references over the classes of cited patents."""
    return linkage.originality_index(*_edges_patents(spark, data_dir))


def assignee_self_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations made by each assignee's patents and those to its own patents."""
    return linkage.assignee_self_citations(*_edges_patents(spark, data_dir))


def assignee_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """h-index of each assignee over citations received."""
    return linkage.assignee_h_index(*_edges_patents(spark, data_dir))


def cohort_citation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each patent is cited compared with its category and grant year."""
    return linkage.cohort_impact(*_edges_patents(spark, data_dir))


def citation_localization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether patents of each country are cited from home more often than technology and year suggest."""
    return flows.citation_localization(*_edges_patents(spark, data_dir))


def assignee_spillover_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much patenting by all others lies close to each assignee's own technology."""
    return flows.spillover_pool(table(spark, data_dir, "patent_records"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct and most frequent values of every column of the report inputs."""
    profiles = [quality.column_profile(table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
                for name in ("patent_records", "cite_edges", "country_names")]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


def delayed_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents that were overlooked for years and then cited heavily."""
    return measures.delayed_recognition(*_edges_patents(spark, data_dir))


def patent_measures_rebuild(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the citation measures of every recorded patent as Parquet and return them."""
    path = output_path(spark, "patent_measures", out)
    measures.patent_measures(*_edges_patents(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def citation_fact_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every citation with the attributes of both patents, in one folder per citing year, and return it.

    A filter on citing_year reads only that year's folder.  Large years are
    written by several tasks.
    """
    path = output_path(spark, "citation_facts", out)
    facts = measures.citation_facts(*_edges_patents(spark, data_dir))
    facts.hint("rebalance", "citing_year").write.partitionBy("citing_year").parquet(path)
    return spark.read.schema(facts.schema).parquet(path).select(facts.columns)


# ------------------------------------------------------------- corpus


def book_word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per corpus file."""
    return text.word_count_by_file(table(spark, data_dir, "book_lines"))


def book_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent corpus words."""
    return text.top_words(text.word_count(table(spark, data_dir, "book_lines")), k)


def book_line_grep(spark: SparkSession, data_dir: str, needle: str = "CHAPTER") -> DataFrame:
    """Corpus lines containing ``needle`` literally."""
    return text.grep_lines(table(spark, data_dir, "book_lines"), needle)


def book_file_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words that best set each corpus file apart from the others."""
    return text.file_keywords(table(spark, data_dir, "book_lines"), k)


def book_search_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the corpus's search index as Parquet and return it.

    The files are sorted by word, so a search for one word reads only the
    row groups whose range holds it.
    """
    path = output_path(spark, "book_search_index", out)
    text.search_index(table(spark, data_dir, "book_lines")).orderBy("word", "file").write.parquet(path)
    return spark.read.parquet(path)


def book_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that recur side by side more often than chance explains."""
    return text.collocations(table(spark, data_dir, "book_lines"))


def approx_distinct_words_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct words per corpus file."""
    return text.distinct_words_by_file(table(spark, data_dir, "book_lines"))


def word_count_files(spark: SparkSession, paths: str | list[str], out: str | None = None) -> DataFrame:
    """Word frequencies over text files (plain, gzip or bzip2); writes ``word TAB n`` lines."""
    path = output_path(spark, "book_word_count", out)
    counts = text.word_count(read_text_lines(spark, paths))
    write_key_value_text(counts, path, "word", "n")
    lines = read_text_lines(spark, path)
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(parts.getItem(0).alias("word"), F.get(parts, 1).cast("bigint").alias("n"))


def book_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over the corpus table (every line counts)."""
    return text.word_count(table(spark, data_dir, "book_lines"))


# ------------------------------------------------------------- raw files


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte length and MD5 of every raw file."""
    return checksums(table(spark, data_dir, "raw_files"))


def file_byte_slices(spark: SparkSession, data_dir: str, start: int = 25, percentage: int = 50) -> DataFrame:
    """The ``[start, start+percentage)`` per-cent byte range of every raw file."""
    return slice_bytes(table(spark, data_dir, "raw_files"), start, percentage)


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw files with identical bytes.

    Files are grouped by MD5, byte length and a second, independent 64-bit
    hash, so only the small digests are shuffled, never the bytes, and two
    different contents would have to collide in both hashes to merge.
    """
    files = table(spark, data_dir, "raw_files")
    groups = (files.groupBy(F.md5("content").alias("md5"), F.octet_length("content").cast("bigint").alias("length"),
                            F.xxhash64("content").alias("_h"))
              .agg(F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths")))
    return groups.where(F.col("n_files") >= 2).select("md5", "length", "n_files", "paths")



# ------------------------------------------------------------- sorting


def citation_sort_check(spark: SparkSession, data_dir: str, out: str | None = None,
                        num_files: int | None = None) -> DataFrame:
    """Sort the citation rows into globally ordered Parquet files, then validate them.

    Rows are ordered by (cited, citing) with nulls first, range-partitioned
    into files that each hold one contiguous key range.  Returns one row:
    the number of rows, the number of order violations (0 when sorted) and
    an order-independent checksum of the rows.
    """
    path = output_path(spark, "citation_sort_check", out)
    edges = table(spark, data_dir, "cite_edges")
    keyed = edges.select(F.struct(F.col("cited"), F.col("citing")).alias("key"), "citing", "cited")
    sort_records(keyed, path, key="key", num_files=num_files, tie_breaker=None)
    return validate_sort(spark, path, key="key")
