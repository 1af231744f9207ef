"""Session construction and the shared working folder.

Jobs that write (bronze, silver, sales, checkpoints, models) need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the jobs
read it from the session and create uniquely named subfolders below it. Only when the
setting is absent (a local session, as in tests) is a fresh local folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every terrace session wants: UTC wall clock, adaptive execution with skew
# splitting, Arrow for the few Python steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "terrace",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with terrace's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: ``spark.checkpoint.dir``, set here only if unset."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_CONF, current)
        spark.sparkContext.setCheckpointDir(current)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared working folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Steps that run Python on executors (Arrow UDFs, ``mapInPandas``, stateful stream
    functions) refer to terrace code. The package is zipped once per session into the
    shared working folder and added with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_terrace_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_workspace(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        local = tempfile.mkdtemp(prefix="pyfiles-")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "terrace.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    out.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._terrace_shipped = True
