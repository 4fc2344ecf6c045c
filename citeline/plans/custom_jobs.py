"""Jobs that run caller-supplied code: external programs, per-batch row
functions and per-group functions."""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeline.examples import CLAIMS_MAP, CLAIMS_REDUCE
from citeline.operators.custom import map_records, pipe_commands, reduce_groups
from citeline.operators.records import records_as_lines
from citeline.plans.common import table

WHOLE_NUMBER = re.compile(r"-?[0-9]+")


def _executor_python(spark: SparkSession) -> str:
    """The interpreter to start the example programs with on executors.

    The session's ``spark.pyspark.python`` setting, else ``PYSPARK_PYTHON``
    (how clusters name the executors' Python), else this process's own
    interpreter, which is the executors' one in local mode.
    """
    import os

    conf = spark.sparkContext.getConf()
    return (conf.get("spark.pyspark.python", None) or os.environ.get("PYSPARK_PYTHON")
            or ("python3" if not sys.executable else sys.executable))


def country_claims_piped(spark: SparkSession, data_dir: str, map_program: str = str(CLAIMS_MAP),
                         reduce_program: str = str(CLAIMS_REDUCE), interpreter: str | None = None,
                         num_reducers: int | None = None) -> DataFrame:
    """Floored average claims per country computed by external map and reduce programs.

    Records are rendered as comma-separated lines, quoted where needed; carriage returns and line
    feeds inside a field become spaces so that each record stays one line
    (claims are trimmed of both anyway).  Both programs are shipped with
    the job and run next to it.
    """
    run = interpreter or _executor_python(spark)
    patents = table(spark, data_dir, "patent_records")
    lines = records_as_lines(patents).select(F.regexp_replace("value", "[\r\n]", " ").alias("value"))
    map_name = map_program.rsplit("/", 1)[-1]
    reduce_name = reduce_program.rsplit("/", 1)[-1]
    out = pipe_commands(spark, lines, f"{run} {map_name}", f"{run} {reduce_name}",
                        files=[map_program, reduce_program], num_reducers=num_reducers)
    return out.select(F.col("key").alias("country"), F.col("value").cast("bigint").alias("avg_claims"))


def claims_rows(batch: pd.DataFrame) -> pd.DataFrame:
    """Example row function: (country, claims) for records whose claims parse, none otherwise.

    Blank or null claims count as 0; a record with junk claims, or a value
    outside 64 bits, emits no row.
    """
    text = batch["claims"].fillna("").str.strip(" \t\r\n")
    ok = (text == "") | text.map(lambda s: WHOLE_NUMBER.fullmatch(s) is not None and -(2 ** 63) <= int(s) < 2 ** 63)
    keep = batch[ok]
    values = text[ok].map(lambda s: int(s) if s else 0)
    return pd.DataFrame({"country": keep["country"].str.replace('"', "", regex=False),
                         "claims": values.astype("int64")})


def user_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example row function over every patent record (zero or one row each)."""
    patents = table(spark, data_dir, "patent_records").select("country", "claims")
    return map_records(patents, claims_rows, "country string, claims bigint")


def partial_sums(batch: pd.DataFrame) -> pd.DataFrame:
    """Example combiner: (country, total, n) per country within one Arrow batch."""
    g = batch.groupby("country", sort=False)["claims"].agg(["sum", "count"]).reset_index()
    return pd.DataFrame({"country": g["country"], "total": g["sum"].astype("int64"),
                         "n": g["count"].astype("int64")})


def floored_mean(group: pd.DataFrame) -> pd.DataFrame:
    """Example group function: the floored mean of one country's partial sums."""
    total, n = int(group["total"].sum()), int(group["n"].sum())
    return pd.DataFrame({"country": [group["country"].iloc[0]], "avg_claims": [total // n]})


def user_group_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored average claims per country with caller-supplied combine and reduce functions.

    The combiner shrinks each batch to one row per country before the
    shuffle, so the group function sees one row per batch, never the
    records of a country holding half the data.
    """
    rows = user_map_records(spark, data_dir)
    return reduce_groups(rows, ["country"], floored_mean, "country string, avg_claims bigint",
                         combine=partial_sums, combine_schema="country string, total bigint, n bigint")
