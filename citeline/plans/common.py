"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeline.session import work_dir
from citeline.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def output_path(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` when given, else a fresh folder for ``job`` under the work root."""
    return out if out else work_dir(spark, "outputs", job)
