"""File-system helpers on Hadoop's FileSystem API, so they work for any
scheme Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def output_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS marker)."""
    return output_exists(spark, path.rstrip("/") + "/_SUCCESS")


def publish_dir(spark: SparkSession, staged: str, final: str) -> None:
    """Move a finished staging folder to its final name in one rename.

    Readers of ``final`` see either nothing or the whole output, never a
    half-written one.  Fails when ``final`` already exists.
    """
    fs, src = _fs_and_path(spark, staged)
    _, dst = _fs_and_path(spark, final)
    if fs.exists(dst):
        raise FileExistsError(f"output already exists: {final}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {staged} to {final}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (a staging folder)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
