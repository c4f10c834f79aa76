"""Spark session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import atexit
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing and skewed-join splitting), ANSI-free arithmetic is not assumed
# anywhere (the jobs use try_* functions explicitly).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "urna",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    On a cluster ``master`` stays ``None`` so spark-submit decides, and the
    cluster names ``spark.checkpoint.dir``; a local session may leave it unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    Where the setting is unset, a local master gets a temporary folder. Any
    other master fails: its executors would each write to their own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="urna-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Intermediate tables written by this process, with the file-system classes and settings to remove them.
_scratch: dict[str, tuple] = {}


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint directory for an intermediate table.

    The path keeps the directory's scheme. What is written there goes with
    ``drop_scratch`` or, at the latest, when the process ends.
    """
    path = f"{checkpoint_dir(spark)}/{name}-{os.urandom(6).hex()}"
    _scratch[path] = (spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration())
    return path


def table_dir_or_scratch(spark: SparkSession, name: str) -> str:
    """Where a job keeps the lasting table ``name``: under the folder in ``spark.urna.tables.dir``.

    Where the setting is unset, the table lasts as long as the process, in a fresh scratch folder.
    """
    lasting = spark.conf.get("spark.urna.tables.dir", None)
    return f"{lasting.rstrip('/')}/{name}" if lasting else scratch_dir(spark, name)


def drop_scratch(*paths: str) -> None:
    """Delete intermediate tables that this process made; other paths are refused."""
    for path in paths:
        jvm, settings = _scratch.pop(path)
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(settings).delete(target, True)


def _drop_all_scratch() -> None:
    for path in list(_scratch):
        try:
            drop_scratch(path)
        except Exception as error:  # the JVM may be gone; the folder then stays for the cluster's own cleanup
            print(f"left {path}: {type(error).__name__}")
            return


atexit.register(_drop_all_scratch)


def checkpointed(df, name: str = "stage"):
    """Write ``df`` once as a Parquet table under the checkpoint directory and read it back.

    Used for intermediates that several branches of a job read: the upstream
    joins run once, the lineage is cut (a lost executor costs a reread, not a
    recomputation), and the reread table carries real size statistics for the
    optimizer. One job writes it, where ``Dataset.checkpoint`` would compute
    the plan twice.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
