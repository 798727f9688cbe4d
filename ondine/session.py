"""Session helpers.

Every job in this package works on UTC instants (the feed carries epoch seconds and
ISO-8601 text with a ``+00:00`` offset), so the session time zone is pinned to UTC
before any timestamp is parsed or formatted.
"""

from __future__ import annotations

import itertools
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings a job relies on; applied to a running session without restarting it.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "ondine",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs of this package."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the session setting) or the context's
    checkpoint directory, and make sure ``DataFrame.checkpoint`` writes there. On a
    cluster it must be set: a machine-local temporary folder would not survive the loss
    of an executor, so the job refuses to run. Only a ``local`` master, where driver
    and executors share one machine, falls back to a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
                "and job outputs (for example with SparkSession.builder.config(...))")
        root = tempfile.mkdtemp(prefix="ondine-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` when none is set (tests)."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.conf.set("spark.checkpoint.dir", default)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex)


def _write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and free its shuffle files at once.

    Nothing reads them again, since later steps start from the written table. Without this
    they fill the executors' disks until the JVM happens to collect their handles.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, None)
    conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(key) if before is None else conf.set(key, before)


def keep_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage: later stages, and retries after a lost executor, start from
    the shared files. Columns that a stage doesn't use aren't read again.
    """
    path = scratch_path(df.sparkSession, job)
    _write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like :func:`keep_table` for tables that a job needs only until the block ends.

    Yields a function that writes a table and reads it back. All of them lie in one new
    folder, which is removed at the end; a result that still reads them must be kept by
    :func:`keep_table` first.
    """
    folder, numbers = scratch_path(spark, job), itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        _write_once(df, path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
