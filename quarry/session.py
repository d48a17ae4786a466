"""Session construction and shared-storage helpers.

Jobs that cut lineage or write side outputs need a folder every executor can
reach.  On a cluster that folder is named by ``spark.checkpoint.dir``; the
helpers here read it from the session and only fall back to a fresh local
folder when Spark runs in local mode and nothing is configured (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Spark's setting that removes the shuffle files of a query when it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    The session zone is pinned to UTC because epoch conversions and packed
    date parsing must not shift with the machine's zone.
    """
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
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only in local mode.

    ``spark.checkpoint.dir`` is read from the session.  When it is unset and
    Spark runs in local mode, a fresh folder under the system temp directory
    is created and installed as the context's checkpoint directory.  On a
    cluster without the setting this raises, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    local = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return a DataFrame that reads it.

    Iterative jobs call this on inputs they reuse many times: later plans start
    from stored rows (surviving the loss of an executor) and stay small.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/scratch/{name}-{uuid.uuid4().hex[:12]}"


#: Files behind the tables made by ``stored`` that are still there.
_STORED: WeakKeyDictionary = WeakKeyDictionary()


def _on_file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored(table, name: str):
    """Write ``table`` below the shared checkpoint folder and return a reader of the files.

    What is read several times is then computed once, and survives the loss of executors.
    The shuffle files of the write go at once, so that long jobs hold no more than one step's;
    the table's own files go with ``discard`` or when this Spark application ends.
    """
    spark = table.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    place, files = _on_file_system(spark, path)
    files.deleteOnExit(place)
    reader = spark.read.schema(table.schema).parquet(path)
    _STORED[reader] = path
    return reader


def discard(*tables) -> None:
    """Remove the files of tables that ``stored`` made and that nothing reads any more."""
    for table in tables:
        place, files = _on_file_system(table.sparkSession, _STORED.pop(table))
        files.delete(place, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the data files directly under ``path`` (Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


__all__ = ["build_session", "checkpoint_dir", "cut_lineage", "scratch_path", "stored", "discard", "local_path",
           "path_exists", "list_files", "DEFAULT_CONF"]
