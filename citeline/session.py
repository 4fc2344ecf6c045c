"""Session settings and the shared work folder.

Jobs that write side outputs, checkpoints or streaming progress keep them
under the folder the cluster names in ``spark.checkpoint.dir`` -- a shared
file system on a real cluster -- never under a machine-local temporary path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE coalesces small shuffle
# partitions, splits skewed join partitions (a single cited patent may hold
# a third of all citation rows) and turns joins into broadcasts only after
# measuring the smaller side at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "citeline", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode it is the memory of every task as well.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: the jobs must not fall back to a
    folder that only one machine can see.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir appends a per-application folder; keep its parent.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on the shared "
            "file system (or call SparkContext.setCheckpointDir) before running")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the layout of long-lived state (stream checkpoints, stores);
# a change of layout gets new folders instead of resuming incompatible state.
STATE_VERSION = "v1"


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared work root for one job's outputs.

    ``fresh`` appends a unique run id so that a job never writes into an
    earlier run's output.
    """
    path = "/".join([checkpoint_root(spark), "citeline", *parts])
    if not fresh:
        path = f"{path}/{STATE_VERSION}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``citeline`` importable in the executors' Python workers.

    Jobs that run Python on executors (pandas functions, external-program
    pipes) pickle references to this package's functions.  When the
    package is not installed on the executors, a zip of it is written to
    the shared work root and added with ``addPyFile``, once per
    application.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = work_dir(spark, "pyfiles", fresh=True) + "/citeline.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(buf.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
