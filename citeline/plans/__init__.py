"""End-to-end jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir, ...) -> DataFrame``.  Jobs with
a sink write it to a fresh folder under the shared work root (see
:mod:`citeline.session`) unless an output path is given, and return the
typed rows read back from what they wrote.
"""
