"""Encode observations as keyed JSON messages, the way the collector publishes them.

The key is the station id (null when it is empty). The value is one JSON object per
observation whose keys depend on the content type: a show carries ``current_show`` (with
``show_id``/``show_title`` only when the step names a parent show) and
``podcast_episode`` only when it has one, music carries ``current_track``, a filler
carries ``blank_title``. ``mainArtists`` is written back exactly as it was received
(array or bare string). Times are UTC ISO-8601 text ending ``+00:00``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.functions import columns as C

_JSON = {"ignoreNullFields": "false"}


def encode_messages(observations: DataFrame) -> DataFrame:
    """``key, value, snapshot_time, step_pos`` for each observation of ``observations_full``."""
    o = observations
    base = [
        F.col("step_id"), F.col("station_id"), F.col("station_name"),
        C.iso_text("snapshot_time").alias("snapshot_time"),
        C.iso_text("broadcast_start").alias("broadcast_start"),
        C.iso_text("broadcast_end").alias("broadcast_end"),
        F.col("content_type"), F.col("is_local_station"),
        F.when(F.col("is_local_station"), F.struct("lat", "lon")).alias("geo_location"),
    ]
    tail = [F.col("themes"), F.col("has_podcast"), F.col("is_current")]
    show_common = [F.col("episode_id").alias("id"), F.col("episode_title").alias("title"),
                   F.col("description"), F.col("show_url").alias("url"),
                   F.col("published_date")]
    current_show = F.parse_json(F.when(
        F.col("has_show"),
        F.to_json(F.struct(*show_common, F.col("show_id"), F.col("show_title")), _JSON),
    ).otherwise(F.to_json(F.struct(*show_common), _JSON))).alias("current_show")
    artists = F.when(F.col("artists_raw").isNull(), F.lit(None).cast("variant")).when(
        F.json_array_length("artists_raw").isNotNull(), F.parse_json("artists_raw")
    ).otherwise(F.col("artists_raw").cast("variant"))
    current_track = F.struct(F.col("track_id").alias("id"), F.col("track_title").alias("title"),
                             F.col("album"), artists.alias("artists")).alias("current_track")

    def doc(*middle):
        return F.to_json(F.struct(*base, *middle, *tail), _JSON)

    value = (F.when((F.col("content_type") == "show") & F.col("has_podcast"),
                    doc(current_show, F.col("podcast_episode")))
             .when(F.col("content_type") == "show", doc(current_show))
             .when(F.col("content_type") == "music", doc(current_track))
             .otherwise(doc(F.col("blank_title"))))
    return o.select(F.nullif(F.col("station_id"), F.lit("")).alias("key"), value.alias("value"),
                    "snapshot_time", F.col("step_pos").cast("int").alias("step_pos"))


#: Most steps of one poll that :func:`as_topic_records` can keep apart.
STEPS_PER_POLL = 1024


def as_topic_records(messages: DataFrame) -> DataFrame:
    """Messages with the place in a topic that a broker would give them.

    For a folder that stands in for a topic. Every station is a partition, and an offset
    follows from the poll's instant and the step's place in the grid. So offsets rise in
    publishing order, and a message published again is a copy of the same record.
    """
    return messages.withColumns({
        "partition": F.pmod(F.xxhash64("key"), F.lit(2**31 - 1)).cast("int"),
        "offset": F.unix_micros("snapshot_time") * STEPS_PER_POLL + F.col("step_pos"),
        "timestamp": F.current_timestamp()})


def first_observations(observations: DataFrame, stations, n: int = 2) -> DataFrame:
    """The first ``n`` observations of each chosen station, ranked from 1.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows per station in each
    map task before the shuffle, so a busy station sends ``n`` rows per task.
    """
    chosen = observations.filter(F.col("station_id").isin(list(stations)))
    w = Window.partitionBy("station_id").orderBy("snapshot_time", "step_pos")
    return (chosen.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("station_id", F.col("rank").cast("int").alias("rank"), "snapshot_time",
                    "step_pos", "step_id", "content_type"))
