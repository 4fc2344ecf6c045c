"""From raw documents to training tokens, stage by stage.

``run(spark, data_dir)`` applies the stages to the ``documents`` table.  Every
stage's result is written as Parquet on shared storage and read back, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeline.llm import jobs
from citeline.llm.common import scratch, stored
from citeline.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("exact copies", jobs.drop_exact_copies),
    ("near copies", jobs.drop_near_copies),
    ("source mix", jobs.mix_documents),
    ("tokens", jobs.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the last one's rows."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
