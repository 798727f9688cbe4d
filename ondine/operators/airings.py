"""Airings: one row per real broadcast, however many polls reported it.

Each poll returns the steps of roughly the past hour, so one airing is reported by about a
dozen polls. An airing is identified by ``(station_id, step_id)``; a step without an id
(``''`` or null) is identified by ``(station_id, broadcast_start)`` instead, so that
id-less steps of one station do not merge. Values come from the latest report (greatest
snapshot time, then greatest offset), which picks up fields filled in later, such as
the podcast episode.

The key has one value per airing, so no single group is large even when one station
produces a large share of the records; the aggregation is combined map-side before the
shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.functions import columns as C

AIRING_KEY = ["station_id", "step_id", "start_key"]


def latest_fields() -> dict:
    """Fields carried from the latest report of an airing."""
    return {
        "start_time": F.col("broadcast_start_time"),
        "end_time": F.col("broadcast_end_time"),
        "broadcast_start": F.col("broadcast_start"),
        "content_type": F.col("content_type"),
        "title": F.when(F.col("content_type") == "show", F.col("episode_title"))
                   .when(F.col("content_type") == "music", F.col("track_title"))
                   .when(F.col("content_type") == "blank", F.col("blank_title")),
        "show_title": F.col("show_title"),
        "show_id": F.col("current_show.show_id"),
        "description": F.col("description"),
        "themes": F.col("themes"),
        "has_podcast": F.col("has_podcast"),
        "artists": F.col("current_track.artists"),
        "album": F.col("album"),
        "track_id": F.col("track_id"),
        "is_local_station": F.col("is_local_station"),
        "podcast_duration": F.col("podcast_episode.duration"),
        "podcast_id": F.col("podcast_episode.id"),
    }


def with_airing_key(docs: DataFrame, keep_all: bool = False) -> DataFrame:
    """Add the airing identity columns; drop documents that have neither an id nor a start.

    ``keep_all`` keeps those too, with both columns null.

    ``step_id`` keeps a real id and is null for airings identified by their start;
    ``start_key`` holds the start text for those and is null otherwise.
    """
    sid = F.col("step_id")
    real_id = sid.isNotNull() & (sid != "")
    keyed = docs.withColumns({
        "step_id": F.when(real_id, sid),
        "start_key": F.when(~real_id, F.col("broadcast_start")),
    })
    return keyed if keep_all else identified(keyed)


def identified(keyed: DataFrame) -> DataFrame:
    """Rows that belong to an airing: those with a step id or a start."""
    return keyed.filter("step_id is not null or start_key is not null")


def distinct_broadcasts(docs: DataFrame, keep_all: bool = False) -> DataFrame:
    """Collapse repeated sightings of each airing into one row.

    ``first_seen``/``last_seen`` are the least and greatest snapshot times, and
    ``sightings`` counts distinct snapshot times (a re-sent record counts once).
    ``duration_s`` is ``end - start`` in seconds with no +1. Copies of a record change
    nothing here, so they needn't be removed first. ``keep_all`` adds a row per station for
    its documents that belong to no airing (see :func:`identified`).
    """
    keyed = with_airing_key(docs, keep_all)
    latest = F.struct(*[expr.alias(name) for name, expr in latest_fields().items()])
    order = F.struct("snapshot_ts", "offset", "partition")
    airings = keyed.groupBy(*AIRING_KEY).agg(
        F.max_by(latest, order).alias("_l"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.size(F.collect_set(F.expr("if(step_id is not null or start_key is not null, snapshot_ts, null)"))).cast("long").alias("sightings"),
    )
    return airings.select(
        "station_id", "step_id", "start_key", "_l.*", "first_seen", "last_seen", "sightings",
    ).withColumn(
        "duration_s", F.unix_seconds("end_time") - F.unix_seconds("start_time"))


BROADCAST_COLUMNS = [
    "station_id", "step_id", "start_time", "end_time", "content_type", "title", "show_title",
    "themes", "has_podcast", "artists", "album", "is_local_station", "duration_s",
    "first_seen", "last_seen", "sightings",
]


def live_at(airings: DataFrame, as_of) -> DataFrame:
    """Airings on air at ``as_of``: ``start_time <= as_of <= end_time``, both inclusive.

    A null bound never matches. Two airings of one station can both match at a
    shared boundary.
    """
    return airings.filter(C.between_closed(instant(as_of), "start_time", "end_time"))


def now_playing(airings: DataFrame, as_of) -> DataFrame:
    """Per station, the airing on air at ``as_of``; the latest start wins a tie, then
    the smallest step id (null ids last).

    The window only sees airings already filtered to one instant: at most a couple of
    rows per station.
    """
    w = Window.partitionBy("station_id").orderBy(
        F.col("start_time").desc(), F.col("step_id").asc_nulls_last())
    return (live_at(airings, as_of).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def instant(as_of):
    """A timestamp column from a Column, an ISO text (UTC) or a datetime (naive = UTC)."""
    if hasattr(as_of, "_jc"):
        return as_of
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp")


def latest_instant(df: DataFrame, column: str) -> str | None:
    """The greatest value of a timestamp column as UTC text (microseconds kept)."""
    return df.agg(F.date_format(F.max(column), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]


def default_as_of(airings: DataFrame) -> str | None:
    """Halfway between the least and greatest snapshot time, cut to whole seconds, as
    UTC text.

    Computed with one global aggregate (a single row comes back to the driver).
    """
    row = airings.agg(F.min(F.unix_micros("first_seen")).alias("lo"),
                      F.max(F.unix_micros("last_seen")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    secs = ((row["lo"] + row["hi"]) // 2) // 1_000_000
    return _dt.datetime.fromtimestamp(secs, tz=_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
