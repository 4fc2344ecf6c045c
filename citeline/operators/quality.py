"""Data-quality checks on the citation table and raw deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeline.functions.parsing import SIGNED_DIGITS, strip_quotes_once
from citeline.operators.citations import valid_edges


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """(citing, cited, n_rows) for non-null edges that occur in two or more rows."""
    return (valid_edges(edges).groupBy("citing", "cited").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2))


def mutual_citations(edges: DataFrame) -> DataFrame:
    """(patent_a, patent_b), a < b, for distinct patents that cite each other.

    Every non-self edge is keyed by its unordered pair and tagged with its
    direction; a pair is mutual when both directions occur, i.e. the
    smallest and largest tag differ.  One partially aggregated shuffle, no
    self-join and no separate de-duplication.
    """
    e = valid_edges(edges).where(F.col("citing") != F.col("cited"))
    forward = F.col("citing") < F.col("cited")
    return (e.groupBy(F.least("citing", "cited").alias("patent_a"), F.greatest("citing", "cited").alias("patent_b"))
            .agg(F.min(forward).alias("_lo"), F.max(forward).alias("_hi"))
            .where(F.col("_lo") != F.col("_hi")).select("patent_a", "patent_b"))


# Two numbers, each with optional spaces around it and an optional pair of
# double quotes, and at most one trailing carriage return.
DELIVERY_LINE = r'\A *("?)([0-9]+)\1 *, *("?)([0-9]+)\3 *\r?\z'


def delivery_fields(value: Column) -> tuple[Column, Column, Column]:
    """(valid, citing, cited) of one raw delivery line.

    Valid: the line reads like ``DELIVERY_LINE`` and both numbers lie between
    1 and 2^63-1.
    """
    citing, cited = [F.regexp_extract(value, DELIVERY_LINE, group).try_cast("bigint") for group in (2, 4)]
    return F.coalesce((citing > 0) & (cited > 0), F.lit(False)), citing, cited


def check_delivery(lines: DataFrame) -> DataFrame:
    """Data lines (header line 1 of each file removed) with ``valid``, ``citing``, ``cited``."""
    valid, f1, f2 = delivery_fields(F.col("value"))
    return (lines.where(F.col("line_no") != 1)
            .select("file", "line_no", "value", valid.alias("valid"),
                    F.when(valid, f1).alias("citing"), F.when(valid, f2).alias("cited")))


def delivery_quarantine(lines: DataFrame) -> DataFrame:
    """(file, line_no, value) of every invalid data line, unchanged."""
    return check_delivery(lines).where(~F.col("valid")).select("file", "line_no", "value")


def delivery_pairs(lines: DataFrame) -> DataFrame:
    """Distinct valid (citing, cited) pairs of a delivery."""
    return check_delivery(lines).where("valid").select("citing", "cited").distinct()


def _lenient_long(field: Column) -> Column:
    t = F.regexp_replace(field, r"^\s+|\s+$", "")
    t = strip_quotes_once(t)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def delivery_typed_rows(lines: DataFrame) -> DataFrame:
    """(file, line_no, citing, cited) with a two-column integer schema; bad fields become null.

    Line 1 of each file and blank lines are skipped; fields after the
    second are ignored.
    """
    parts = F.split(F.col("value"), ",")
    return (lines.where((F.col("line_no") != 1) & ~F.col("value").rlike(r"^\s*$"))
            .select("file", "line_no",
                    _lenient_long(F.get(parts, 0)).alias("citing"),
                    _lenient_long(F.get(parts, 1)).alias("cited")))


def column_profile(rows: DataFrame) -> DataFrame:
    """(column_name, n_rows, n_null, n_distinct, n_top) for every column of ``rows``, exactly.

    ``n_top`` counts the rows that hold the most frequent value.  Text compares
    exactly, an empty text is a value, NaN is one value and 0.0 equals -0.0.
    The table is read once: every row gives one entry per column, and
    entries are counted within each task before they are shuffled, so a value that
    most rows share costs one row per task.
    """
    def as_text(field) -> Column:
        value = F.col(f"`{field.name}`")
        return (value + F.lit(0.0) if field.dataType.typeName() in ("double", "float") else value).cast("string")

    cells = [F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value")) for f in rows.schema.fields]
    none = rows.sparkSession.createDataFrame([(f.name,) for f in rows.schema.fields], "column_name string")
    counts = (rows.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
              .unionByName(none.select("column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))))
    is_null = F.col("value").isNull()
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
        F.count("value").alias("n_distinct"), F.coalesce(F.max(F.when(~is_null, F.col("n"))), F.lit(0)).alias("n_top"))
