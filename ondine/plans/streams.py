"""Streaming jobs run over the landed tables until every record is processed.

Each function starts its Structured Streaming job with ``availableNow`` over the files
under ``root`` (``<name>*.parquet``), writes into a fresh folder under the session's
checkpoint root, waits for the job to drain, and returns the written table. A restart
with the same checkpoint folder resumes after the last committed micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine.plans.reference_queries import AIRINGS_CTE
from ondine.sources import sinks
from ondine.sources import tables as T
from ondine.session import scratch_path
from ondine.streaming import jobs as J


def landed(root: str, name: str) -> str:
    """Glob of the landed files of one table under ``root``."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def drain(query) -> None:
    """Wait until a job has processed all that landed; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _paths(spark: SparkSession, job: str):
    base = scratch_path(spark, job)
    return base, os.path.join(base, "checkpoint"), os.path.join(base, "out")


def _topic(spark, root):
    return J.read_topic_stream(spark, landed(root, "messages"))


def stream_index_snapshots(spark: SparkSession, root: str) -> DataFrame:
    base, ckpt, out = _paths(spark, "stream_index_snapshots")
    J.seed_index(T.read_history(spark, root), out)
    drain(J.index_stream(spark, landed(root, "messages"), out, os.path.join(base, "rejects"), ckpt, echo=True))
    return T.read_index(spark, out).select(
        "doc_id", "snapshot_date", "station_id", "snapshot_time", "content_type",
        "station_brand", "theme_count", "is_currently_live")


def stream_collect_observations(spark: SparkSession, root: str) -> DataFrame:
    base, ckpt, out = _paths(spark, "stream_collect_observations")
    drain(J.collect_stream(spark, landed(root, "responses"), T.read_stations(spark, root), out,
                          os.path.join(base, "triage"), ckpt))
    return spark.read.parquet(out).select(
        "cycle_id", "station_id", "snapshot_time", "step_pos", "step_id", "content_type",
        "is_local_station", "themes", "has_podcast", "is_current")


def stream_station_activity(spark: SparkSession, root: str) -> DataFrame:
    _, ckpt, out = _paths(spark, "stream_station_activity")
    drain(J.station_activity_stream(_topic(spark, root), out, ckpt))
    return spark.read.parquet(out).select(
        "window_start", "window_end", "station_id", "observations", "airings")


def stream_live_themes(spark: SparkSession, root: str) -> DataFrame:
    _, ckpt, out = _paths(spark, "stream_live_themes")
    drain(J.live_themes_stream(_topic(spark, root), out, ckpt))
    return spark.read.parquet(out).select("window_start", "theme", "airings")


def stream_music_talk_ratio(spark: SparkSession, root: str) -> DataFrame:
    _, ckpt, out = _paths(spark, "stream_music_talk_ratio")
    drain(J.music_talk_stream(_topic(spark, root), out, ckpt))
    return spark.read.parquet(out).select(
        "window_start", "station_id", "music", "talk", "blank", "count_ratio")


def stream_theme_pairs(spark: SparkSession, root: str) -> DataFrame:
    _, ckpt, out = _paths(spark, "stream_theme_pairs")
    drain(J.theme_pairs_stream(_topic(spark, root), out, ckpt))
    return spark.read.parquet(out).select("window_start", "theme_a", "theme_b", "airings")


def stream_now_playing(spark: SparkSession, root: str) -> DataFrame:
    _, ckpt, out = _paths(spark, "stream_now_playing")
    drain(J.now_playing_stream(_topic(spark, root), out, ckpt, {"availableNow": True}))
    return spark.read.parquet(out).select(
        "station_id", "step_id", "snapshot_time", "content_type", "title", "end_time")


def stream_cycle_report(spark: SparkSession, root: str) -> DataFrame:
    _, ckpt, out = _paths(spark, "stream_cycle_report")
    drain(J.cycle_report_stream(J.read_response_stream(spark, landed(root, "responses")), out, ckpt))
    return spark.read.parquet(out).select(
        "cycle_id", "stations_polled", "stations_with_docs", "documents", "requests")


def stream_dedup_airings(spark: SparkSession, root: str) -> DataFrame:
    _, ckpt, out = _paths(spark, "stream_dedup_airings")
    drain(J.dedup_airings_stream(_topic(spark, root), out, ckpt))
    return spark.read.parquet(out).select(
        "station_id", "step_id", "broadcast_start", "content_type", "first_snapshot", "offset")


def stream_with_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Records kept by a 10-minute watermark on the topic stream, and one row per partition
    without an offset that counts those dropped (``dropped``; null for records)."""
    _, ckpt, out = _paths(spark, "stream_with_lateness")
    drain(J.lateness_stream(_topic(spark, root), out, ckpt))
    rows = spark.read.parquet(out).drop("snapshot_date").withColumn("late", F.lit(0))
    if sinks.exists(spark, f"{out}_dropped"):
        rows = rows.unionByName(spark.read.parquet(f"{out}_dropped").drop("snapshot_date").withColumn("late", F.lit(1)))
    return rows.where("late = 0").drop("late").unionByName(
        rows.groupBy("partition").agg(F.sum("late").alias("dropped")), allowMissingColumns=True)


def stream_metrics(spark: SparkSession, root: str, metric: str = "broadcast_metrics") -> DataFrame:
    """Hourly per-station airing metrics over on-air records, from the topic stream."""
    _, ckpt, out = _paths(spark, f"stream_metrics_{metric}")
    stations = T.read_stations(spark, root) if metric == "geo_distribution" else None
    drain(J.metrics_stream(_topic(spark, root), metric, out, ckpt, stations))
    return spark.read.parquet(out).drop("snapshot_date")


def realtime_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Station metrics, theme counts, local content and live airings per five minutes."""
    _, ckpt, out = _paths(spark, "realtime_analytics")
    drain(J.realtime_metrics_stream(_topic(spark, root), out, ckpt))
    return J.read_metrics(spark, out)


# ------------------------------------------------------------ reference SQL (DuckDB)

REALTIME_METRICS_SQL = "WITH " + AIRINGS_CTE + """,
seen AS (
  SELECT *, time_bucket(INTERVAL '5 minutes', snapshot_ts) AS window_start FROM keyed2 WHERE snapshot_ts IS NOT NULL
),
latest AS (
  SELECT *, content_type = 'show' AS is_show, epoch_us(end_time) - epoch_us(start_time) AS micros
  FROM seen QUALIFY row_number() OVER (PARTITION BY window_start, station_id, air_step, air_start
                                       ORDER BY snapshot_ts DESC, "offset" DESC) = 1
),
metrics AS (
  SELECT window_start, 'airings' AS metric, station_id AS subject, count(*) AS value FROM latest GROUP BY ALL
  UNION ALL SELECT window_start, 'mean_duration_s', station_id, avg(micros) / 1e6 FROM latest GROUP BY ALL
  UNION ALL SELECT window_start, 'podcast_rate', station_id, avg(CASE WHEN has_podcast THEN 1 ELSE 0 END)
            FROM latest WHERE is_show GROUP BY ALL
  UNION ALL SELECT window_start, 'live', station_id, count(*) FROM latest WHERE is_current GROUP BY ALL
  UNION ALL SELECT window_start, 'local_' || content_type, station_id, count(*) FROM latest
            WHERE is_local_station AND content_type IN ('show', 'music', 'blank') GROUP BY ALL
  UNION ALL SELECT window_start, 'theme', theme, count(*)
            FROM (SELECT window_start, unnest(list_distinct(themes)) AS theme FROM latest) GROUP BY ALL
)
SELECT window_start, metric, subject, CAST(value AS DOUBLE) AS value FROM metrics
WHERE value IS NOT NULL AND subject IS NOT NULL"""
