"""Writers: day-partitioned index upserts, idempotent appends, retention and exports.

Tables are plain Parquet partitioned by day. There are two ways to replace rows by key:

* :func:`append_versions` only appends, each row with its version. Readers keep the latest
  version of each key, and :func:`compact_days` merges a day's files now and then. A batch
  costs what it brings, however large its days are. The document index is written like this.
* :func:`upsert_by_key` rewrites the days that received rows (dynamic partition overwrite);
  it suits small tables, such as reports. The merged days are first written to a scratch
  table, so that the job can overwrite the files it read from.

Days that receive nothing stay byte-for-byte untouched. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ondine.session import scratch_tables


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def overwrite_days(df: DataFrame, path: str, day_col: str = "snapshot_date",
                   files_per_day: int | None = None) -> None:
    """Replace the day partitions present in ``df``; leave every other day as it is.

    Rows are spread over ``files_per_day`` write tasks per day (by a hash of the row),
    so one busy day is written in parallel instead of by a single task. The default is
    the session's shuffle partition count.
    """
    spark = df.sparkSession
    n = files_per_day or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns if c != day_col]), F.lit(n))
    (df.repartition(F.col(day_col), spread).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path))


def _on_days_of(stored: DataFrame, rows: DataFrame, day_col: str) -> DataFrame:
    """Stored rows of the days that occur in ``rows``; a null day is a day too."""
    days = [r[0] for r in rows.select(day_col).distinct().collect()]
    listed = F.col(day_col).isin([d for d in days if d is not None])
    return stored.filter(listed | F.col(day_col).isNull() if None in days else listed)


def _without(rows: DataFrame, others: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` whose key isn't among ``others``; null key values equal each other."""
    same = F.lit(True)
    for c in key:
        same = same & F.col(f"rows.{c}").eqNullSafe(F.col(f"others.{c}"))
    return rows.alias("rows").join(others.select(*key).alias("others"), same, "left_anti")


def upsert_by_key(new_rows: DataFrame, path: str, key: list[str],
                  day_col: str = "snapshot_date") -> None:
    """Merge ``new_rows`` into the day-partitioned table at ``path`` by ``key``.

    A new row replaces the stored row with the same key; stored rows of untouched days
    are not read or written. Running the same merge twice leaves the table unchanged.
    """
    spark = new_rows.sparkSession
    if not exists(spark, path):
        overwrite_days(new_rows, path, day_col)
        return
    with scratch_tables(spark, "upsert") as keep:
        new_rows = keep(new_rows)
        if new_rows.isEmpty():
            return
        stored = _on_days_of(spark.read.parquet(path), new_rows, day_col)
        kept = _without(stored, new_rows, key)
        overwrite_days(keep(kept.unionByName(new_rows.select(*stored.columns))), path, day_col)


def append_new(rows: DataFrame, path: str, key: list[str], day_col: str = "snapshot_date") -> int:
    """Append the rows whose key is not stored yet (only their days are read)."""
    spark = rows.sparkSession
    with scratch_tables(spark, "append") as keep:
        rows = keep(rows.dropDuplicates(key))
        if exists(spark, path):
            rows = keep(_without(rows, _on_days_of(spark.read.parquet(path), rows, day_col), key))
        n = rows.count()
        if n:
            rows.write.mode("append").partitionBy(day_col).parquet(path)
        return n


def replace_days(rows: DataFrame, path: str, days: list, day_col: str = "snapshot_date") -> None:
    """Rebuild those of ``days`` that have ``rows``; others stay untouched.

    A listed day without rows stays as it is: removing its data is up to the storage's owner.
    """
    spark = rows.sparkSession
    with scratch_tables(spark, "rebuild") as keep:
        rows = keep(rows.filter(F.col(day_col).isin(days)))
        present = {r[0] for r in rows.select(day_col).distinct().collect()}
        if present:
            overwrite_days(rows, path, day_col)


def expired_days(spark: SparkSession, path: str, as_of=None, days: int = 7,
                 day_col: str = "snapshot_date") -> list[str]:
    """Folders of the day partitions that are older than the retention window.

    The window's ``days`` end with ``as_of``, by default the newest day. Nothing is deleted
    here: whoever owns the storage removes the folders, or has a lifecycle rule do it. Only
    partition values are read, no data.
    """
    listed = sorted({r[0] for r in spark.read.parquet(path).select(day_col).distinct().collect() if r[0] is not None})
    if not listed:
        return []
    last = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of or listed[-1]
    return [f"{path.rstrip('/')}/{day_col}={day}" for day in listed if day <= last - dt.timedelta(days=days)]


#: Column that holds a row's version in tables written by :func:`append_versions`.
VERSION = "_version"


def append_versions(rows: DataFrame, path: str, day_col: str = "snapshot_date") -> None:
    """Append ``rows``, which have a ``_version`` (long), to the day-partitioned table.

    Nothing stored is read. The same rows appended again change nothing for readers.
    """
    rows.hint("rebalance", day_col).write.mode("append").partitionBy(day_col).parquet(path)


def latest_versions(table: DataFrame, key: list[str], day_col: str = "snapshot_date") -> DataFrame:
    """The row of the greatest version for each ``key``; rows without a version come first.

    A key must always fall on the same day; so filters on the day still skip whole folders.
    """
    values = [c for c in table.columns if c not in (*key, day_col)]
    order = F.coalesce(VERSION, F.lit(-(2**63)).cast("long"))
    return (table.groupBy(day_col, *key).agg(F.max_by(F.struct(*values), order).alias("_latest"))
            .select(*key, day_col, "_latest.*"))


def compact_days(table: DataFrame, path: str, key: list[str], most_files: int = 64,
                 day_col: str = "snapshot_date") -> list:
    """Merge the days of ``table``, read from ``path``, that lie in more than ``most_files`` files.

    Afterwards they hold each key's latest version only. Returns the merged days.
    """
    files = table.select(day_col, F.col("_metadata.file_path").alias("file")).distinct()
    days = [r[0] for r in files.groupBy(day_col).count().where(F.col("count") > most_files).collect()]
    if days:
        listed = F.col(day_col).isin([d for d in days if d is not None])
        chosen = table.where(listed | F.col(day_col).isNull() if None in days else listed)
        with scratch_tables(table.sparkSession, "compact") as keep:
            overwrite_days(keep(latest_versions(chosen, key, day_col)), path, day_col, files_per_day=max(1, most_files // 4))
    return days


def print_rows(rows: DataFrame, show: Callable[[str], None] = print) -> None:
    """Print every row as a line of JSON from the task that holds it.

    On a cluster the lines are in the executors' logs; nothing passes through the driver.
    """
    def show_all(part: Iterable[Row]) -> None:
        for row in part:
            show(row[0])
    rows.select(F.to_json(F.struct("*"))).foreachPartition(show_all)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON-lines file; non-ASCII text is written as itself, not escaped."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_topic(messages: DataFrame, topic: str | None = None, path: str | None = None,
                options: dict | None = None) -> None:
    """Publish ``key, value`` messages to a Kafka topic, or to a folder with the same
    columns when no broker is given. Kafka settings pass through ``options``
    (``kafka.bootstrap.servers``, ``kafka.acks`` ...); a failed send fails the job so
    the batch can be retried from its checkpoint."""
    if topic is not None:
        w = messages.select("key", "value").write.format("kafka").option("topic", topic)
        for k, v in {"kafka.acks": "all", "kafka.retries": "3",
                     "kafka.max.request.size": str(5 * 1024 * 1024), **(options or {})}.items():
            w = w.option(k, v)
        w.save()
    elif path is not None:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give a topic or a folder")
