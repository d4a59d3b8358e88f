"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that every job in the library relies on.  Times carry no zone, so
# the session zone is pinned to UTC; AQE re-plans joins and coalesces
# partitions at run time; the web UI stays off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "basketry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    On a cluster leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for what is planned or started inside the block; the earlier ones return after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  Without that
    setting, a folder inside the warehouse serves where every executor can
    reach it: in a local session, or if the warehouse is on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not sc._jsc.sc().isLocal() and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; the warehouse is on this machine only")
        folder = f"{warehouse}/_intermediate"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Used inside loops: the returned DataFrame's plan is a plain file scan,
    so plans and their size estimates do not grow with the number of
    rounds, and a lost executor re-reads shared storage instead of
    recomputing earlier rounds.  The returned object remembers its folder,
    so the caller can ``release`` it once nothing reads it any more.
    """
    spark = spark or df.sparkSession
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/basketry-{uuid.uuid4().hex}"
    # The written table replaces the shuffles behind it, so their files need not stay on the executors' disks.
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.parquet(path)
    table._written_to = path
    return table


def release(*tables) -> None:
    """Delete the checkpoint folders that ``cut_lineage`` wrote for these tables in this run.

    Tables that did not come from ``cut_lineage`` are left alone, so a
    path given by a caller or found in the data is never removed.
    """
    for table in tables:
        path = vars(table).pop("_written_to", None) if table is not None else None
        if path is None:
            continue
        spark = table.sparkSession
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
