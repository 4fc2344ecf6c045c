"""Parquet tables in a folder, and catalog tables that a rerun replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeline.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema, so a file written by
    another tool with different nullability or column order still lines up.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_table(spark: SparkSession, name: str, rows: DataFrame, location: str | None = None) -> DataFrame:
    """Create catalog table ``name`` if missing, then replace its rows with ``rows``.

    ``INSERT OVERWRITE`` makes the load repeatable: a rerun never doubles
    rows.  With ``location`` the table is external, stored at that folder.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) ({cols}) USING parquet{where}", args={"t": name})
    if location:  # the table may exist at another folder, which earlier results still read
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) SET LOCATION '{location}'", args={"t": name})
    view = f"__load_{name}"
    rows.createOrReplaceTempView(view)
    spark.sql("INSERT OVERWRITE TABLE IDENTIFIER(:t) SELECT * FROM IDENTIFIER(:v)",
              args={"t": name, "v": view})
    spark.catalog.dropTempView(view)
    return spark.table(name)
