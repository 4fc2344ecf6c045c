"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeline.session import work_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def scratch(spark: SparkSession, job: str) -> str:
    """A new folder for the intermediate tables of one run of ``job``."""
    return work_dir(spark, "llm", job)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and read it back.

    Cuts the lineage: a lost executor rereads files instead of repeating
    the stages that made them.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
