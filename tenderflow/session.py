"""Spark session settings and the shared working folder.

Every job in this package runs on the DataFrame API. The settings below are
the ones the operators rely on: timestamps are read and printed in UTC,
adaptive execution re-plans joins and coalesces small shuffle partitions at
run time, and Arrow batches are bounded by bytes because a feed member body or
a document can be several megabytes.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Most bytes in an Arrow batch. Each Python task holds up to two batches, whatever the size of its input.
BATCH_BYTES_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    BATCH_BYTES_SETTING: BATCH_BYTES,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tenderflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def bound_batches(spark: SparkSession) -> None:
    """Give a session that sets no bound on the bytes of Arrow batches the one of this package.

    Spark reads the setting when a query runs, so it stays with the session; a
    bound that was set before is left as it is.
    """
    if BATCH_BYTES_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish intermediate tables write below this
    folder, which on a cluster must be visible to every executor. The setting
    is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors")
    return root.rstrip("/")


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder of its session.

    The context's checkpoint folder is set from ``spark.checkpoint.dir`` when
    the session was configured only through that setting.
    """
    sc = df.sparkSession.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df, label: str):
    """Write ``df`` to a fresh folder below the checkpoint root and read it back."""
    folder = scratch_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession):
    """Queries that end within this block give back the disk of their shuffles at once.

    Meant for queries that are run a single time, such as writes of
    intermediate tables: running the same plan again would shuffle anew.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
