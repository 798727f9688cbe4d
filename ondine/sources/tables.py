"""Batch readers for the feed's tables.

A table lives either as a single Parquet file ``<root>/<name>.parquet`` or as a folder of
Parquet files with that name (for example day-partitioned output of this package). The
declared schema is applied so that columns and types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine import schemas
from ondine.session import prepare
from ondine.sources.sinks import latest_versions


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one table of the feed; ``schema`` pins the column types when given."""
    prepare(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station roster: id, group (national, webradio, local) and coordinates."""
    return read_table(spark, root, "stations", schemas.STATIONS)


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed grid responses, one row per station and poll (raw HTTP status and body)."""
    return read_table(spark, root, "responses", schemas.RESPONSES)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed topic records: key, JSON value, partition, offset and broker timestamp."""
    return read_table(spark, root, "messages", schemas.MESSAGES)


def read_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Planned programme grid: one row per planned step with inclusive epoch bounds."""
    return read_table(spark, root, "schedule", schemas.SCHEDULE)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Documents already in the day-partitioned snapshot index."""
    return read_days(spark, table_path(root, "snapshot_history"))


def read_index(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """The document index at ``path``: the latest version of each document.

    Reads tables that jobs append versions to as well as plain ones.
    """
    return latest_versions(_between(read_versions(spark, path), first_day, last_day), ["doc_id"]).select(
        *schemas.DOCUMENT.fieldNames())


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All stored versions of the index's documents, each with its ``_version``."""
    return prepare(spark).read.schema(schemas.STORED_DOCUMENT).parquet(path)


def _between(df: DataFrame, first_day, last_day) -> DataFrame:
    if first_day is not None:
        df = df.filter(F.col("snapshot_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.filter(F.col("snapshot_date") <= F.lit(last_day).cast("date"))
    return df


def read_days(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Scan a day-partitioned index folder as one table.

    Bounds on ``snapshot_date`` become partition filters, so only the matching day
    folders are listed and read.
    """
    prepare(spark)
    return _between(spark.read.parquet(path), first_day, last_day)
