"""The citation graph as an edge table (citing, cited): inversion, citing
lists, in-degree counts and list lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeline.functions.parsing import UNSIGNED_DIGITS, ascii_long, floor_div

# Citing numbers that one row of a citing list covers.
BLOCK_NUMBERS = 100_000


def valid_edges(edges: DataFrame, citing: str = "citing", cited: str = "cited") -> DataFrame:
    """Citation rows with both ends present; repeats and self-citations are kept."""
    return edges.where(F.col(citing).isNotNull() & F.col(cited).isNotNull())


def invert_edges(edges: DataFrame, citing: str = "citing", cited: str = "cited") -> DataFrame:
    """Every row reversed to (cited, citing); nothing is dropped or added."""
    return edges.select(F.col(cited).alias("cited"), F.col(citing).alias("citing"))


def citation_counts(edges: DataFrame, citing: str = "citing", cited: str = "cited") -> DataFrame:
    """(cited, n_citations): the number of rows naming each cited patent.

    Counted straight from the edges, never from materialised lists; Spark
    aggregates partially on the map side, so a patent cited by a third of
    all rows becomes one partial count per map task before the shuffle.
    """
    return (valid_edges(edges, citing, cited)
            .groupBy(F.col(cited).alias("cited"))
            .agg(F.count(F.lit(1)).alias("n_citations")))


def citing_blocks(edges: DataFrame, citing: str = "citing", cited: str = "cited") -> DataFrame:
    """(cited, block, citing_list, row_counts): who cites each patent, in blocks of citing numbers.

    A row lists the citing patents numbered from ``block * BLOCK_NUMBERS`` up to
    the next block, ascending, each once; ``row_counts`` says how many citation
    rows each has.  No row exceeds ``BLOCK_NUMBERS`` items, whatever the number
    of citations.
    """
    pairs = (valid_edges(edges, citing, cited)
             .groupBy(F.col(cited).alias("cited"), F.col(citing).alias("citing")).agg(F.count(F.lit(1)).alias("n")))
    block = floor_div("citing", F.lit(BLOCK_NUMBERS)).alias("block")
    return (pairs.groupBy("cited", block).agg(F.sort_array(F.collect_list(F.struct("citing", "n"))).alias("_items"))
            .select("cited", "block", F.col("_items.citing").alias("citing_list"), F.col("_items.n").alias("row_counts")))


def render_list(items: Column | str, sep: str = ",") -> Column:
    """An array of numbers as decimals joined by ``sep``, no spaces."""
    items = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.transform(items, lambda x: x.cast("string")), sep)


def list_lengths(blocks: DataFrame) -> DataFrame:
    """(cited, n_citations) from citing lists: the citation rows that each patent's blocks stand for."""
    rows = F.aggregate("row_counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return blocks.groupBy("cited").agg(F.sum(rows).alias("n_citations"))


def parse_list_line(value: Column | str, sep: str = "\t") -> dict[str, Column]:
    """Parse a legacy ``cited TAB a,b,c`` line without building the list.

    Returns columns ``valid``, ``cited`` and ``n_items``.  A line is valid
    when it holds ``sep``, its key (trimmed of spaces) is ASCII digits
    within 64 bits, and every non-empty comma-separated item (trimmed of
    spaces) is ASCII digits.  Empty items are ignored.
    """
    value = F.col(value) if isinstance(value, str) else value
    pos = F.instr(value, sep)
    has_sep = pos > 0
    key_text = F.btrim(F.substring(value, F.lit(1), pos - 1), F.lit(" "))
    rest = F.substring(value, pos + len(sep), F.lit(2 ** 31 - 1))
    items = F.filter(F.transform(F.split(rest, ","), lambda x: F.btrim(x, F.lit(" "))),
                     lambda x: x != "")
    key = ascii_long(key_text, signed=False)
    all_digits = F.forall(items, lambda x: x.rlike(UNSIGNED_DIGITS))
    valid = has_sep & key.isNotNull() & all_digits
    return {"valid": valid, "cited": key, "n_items": F.size(items).cast("bigint")}


def legacy_list_lengths(lines: DataFrame) -> DataFrame:
    """(file, line_no, cited, n_items) for every valid legacy list line."""
    p = parse_list_line("value")
    return (lines.select("file", "line_no", p["valid"].alias("_ok"), p["cited"].alias("cited"),
                         p["n_items"].alias("n_items"))
            .where("_ok").drop("_ok"))


def legacy_counts(lines: DataFrame) -> DataFrame:
    """(cited, n_citations) summed over every valid legacy line (column ``value``) of each cited patent."""
    p = parse_list_line("value")
    return (lines.select(p["valid"].alias("ok"), p["cited"].alias("cited"), p["n_items"].alias("n")).where("ok")
            .groupBy("cited").agg(F.sum("n").cast("bigint").alias("n_citations")))
