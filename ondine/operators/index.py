"""Indexer: decode topic records, enrich them and keep one document per station and poll.

A topic record is ``(key, value, partition, offset, timestamp)`` with a JSON document as
value. Decoding never stops on bad input: a null value, text that is not a JSON object,
or a document without ``station_id`` or ``snapshot_time`` goes to a rejects output with
its reason. Accepted records get the index's derived fields (parsed times, live flag,
theme counts and categories, brand, flattened show and track fields) and a document id
``station_id + '_' + snapshot_time``. Because every step of one poll shares the
snapshot time, the id keeps only the last step of each poll: the record with the
greatest offset wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ondine import schemas
from ondine.functions import columns as C

REJECT_REASONS = ("null_value", "invalid_json", "missing_keys")


def distinct_records(messages: DataFrame) -> DataFrame:
    """Records equal in (partition, offset) are copies of one topic record."""
    return messages.dropDuplicates(["partition", "offset"])


_DECODE_SCHEMA = T.StructType(schemas.MESSAGE_VALUE.fields
                              + [T.StructField("_corrupt", T.StringType())])


def with_decoded(records: DataFrame) -> DataFrame:
    """Parse each value once; add ``_v`` (the decoded struct) and ``reason``.

    ``reason`` is null for an accepted record, else the first that applies of
    ``null_value``, ``invalid_json`` (not a JSON object) and ``missing_keys``
    (``station_id`` or ``snapshot_time`` absent or null).

    A single ``from_json`` both decodes and validates: text that is not a JSON object
    lands in the corrupt-record field. That field is also set for a valid object with a
    mistyped member, so only for those (rare) rows a key listing decides. The parse comes
    out of a generator, which later filters and projections don't copy.
    """
    df = records.select("*", F.inline(F.array(F.struct(
        F.from_json("value", _DECODE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"}).alias("_v"),
        C.is_one_json_value("value").alias("_whole")))))
    is_object = (F.when(F.col("_v").isNull(), F.lit(False))
                 .when(F.col("_v._corrupt").isNull(), F.lit(True))
                 .otherwise(F.json_object_keys("value").isNotNull()))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(~is_object | ~F.col("_whole"), "invalid_json")
              .when(F.col("_v.station_id").isNull() | F.col("_v.snapshot_time").isNull(),
                    "missing_keys"))
    return df.withColumn("reason", reason).drop("_whole")


def rejects(records: DataFrame) -> DataFrame:
    """Records the indexer cannot use, with their position in the topic and reason."""
    return (with_decoded(records).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "key", "value", "timestamp", "reason"))


def enrich(decoded: DataFrame) -> DataFrame:
    """Accepted records with the index's derived fields (one row per record).

    ``is_currently_live`` uses the document's own snapshot time as the clock, so a
    replay gives the same answer whenever it runs.
    """
    v = F.col("_v")
    show, track = v["current_show"], v["current_track"]
    df = decoded.filter(F.col("reason").isNull())
    df = df.select(
        "partition", "offset", "key", "timestamp",
        v["station_id"].alias("station_id"), v["step_id"].alias("step_id"),
        v["station_name"].alias("station_name"), v["snapshot_time"].alias("snapshot_time"),
        v["broadcast_start"].alias("broadcast_start"),
        v["broadcast_end"].alias("broadcast_end"), v["content_type"].alias("content_type"),
        v["is_local_station"].alias("is_local_station"), v["geo_location"].alias("location"),
        F.struct(show["id"].alias("id"), show["title"].alias("title"),
                 show["description"].alias("description"), show["url"].alias("url"),
                 show["published_date"].alias("published_date"),
                 show["show_id"].alias("show_id"), show["show_title"].alias("show_title"))
        .alias("current_show"),
        show.isNull().alias("_no_show"),
        v["podcast_episode"].alias("podcast_episode"),
        track.alias("_track"),
        v["blank_title"].alias("blank_title"), v["themes"].alias("themes"),
        F.coalesce(v["has_podcast"], show["has_podcast"].try_cast("boolean"))
        .alias("has_podcast"),
        v["is_current"].alias("is_current"),
    )
    track = F.col("_track")
    artists = C.artists_array(track["artists"])
    artist_text = F.when(F.json_array_length(track["artists"]).isNotNull(),
                         F.array_join(artists, ", ")).otherwise(track["artists"])
    snap_ts = C.parse_iso("snapshot_time")
    df = df.withColumns({
        "snapshot_ts": snap_ts,
        "event_time": F.date_trunc("millisecond", snap_ts),
        "broadcast_start_time": C.parse_iso("broadcast_start"),
        "broadcast_end_time": C.parse_iso("broadcast_end"),
        "current_show": F.when(~F.col("_no_show"), F.col("current_show")),
        "current_track": F.when(track.isNotNull(), F.struct(
            track["id"].alias("id"), track["title"].alias("title"),
            track["album"].alias("album"), artists.alias("artists"))),
        "track_id": track["id"],
        "show_title": C.scrub_placeholder(F.col("current_show.show_title")),
        "episode_title": C.scrub_placeholder(F.col("current_show.title")),
        "show_url": C.scrub_placeholder(F.col("current_show.url")),
        "description": C.scrub_placeholder(F.col("current_show.description")),
        "track_title": C.scrub_placeholder(track["title"]),
        "artist": C.scrub_placeholder(F.coalesce(track["musical_group_name"], artist_text)),
        "album": C.scrub_placeholder(F.coalesce(track["album_title"], track["album"])),
        "release_year": F.when(track["year"].rlike("^[0-9]+$"),
                               track["year"].try_cast("int")),
        "music_label": C.scrub_placeholder(track["label"]),
        "theme_count": F.array_size("themes").cast("int"),
        "theme_categories": C.theme_categories("themes"),
        "station_brand": C.station_brand("station_id"),
        "blank_title": C.scrub_placeholder("blank_title"),
        "doc_id": F.concat(F.col("station_id"), F.lit("_"), F.col("snapshot_time")),
    })
    df = df.withColumns({
        "snapshot_date": F.to_date("event_time"),
        "is_currently_live": F.when(
            F.col("broadcast_start_time").isNotNull() & F.col("broadcast_end_time").isNotNull(),
            C.between_closed("snapshot_ts", "broadcast_start_time", "broadcast_end_time")),
        "step_id_out": C.scrub_placeholder("step_id"),
        "content_type_out": C.scrub_placeholder("content_type"),
    })
    return df.drop("_no_show")


def documents(messages: DataFrame) -> DataFrame:
    """Enriched documents for every accepted, distinct topic record.

    Copies are removed after decoding, so only the fields that a query uses are shuffled.
    """
    return distinct_records(enrich(with_decoded(messages)))


DOCUMENT_COLUMNS = [name for name in schemas.DOCUMENT.fieldNames()]


def as_stored_document(docs: DataFrame) -> DataFrame:
    """Index documents with their ``_version``: later records of a station have greater offsets."""
    return as_index_document(docs, F.col("offset").alias("_version"))


def as_index_document(docs: DataFrame, *more: Column) -> DataFrame:
    """Project enriched records onto the stored document layout, and columns ``more``."""
    return docs.select(
        "doc_id", "snapshot_date", *[C.scrub_placeholder(c).alias(c) for c in ("station_id", "station_name")],
        F.col("step_id_out").alias("step_id"), "snapshot_time", "event_time",
        *[C.scrub_placeholder(c).alias(c) for c in ("broadcast_start", "broadcast_end")],
        "broadcast_start_time", "broadcast_end_time", F.col("content_type_out").alias("content_type"), "is_local_station", "location",
        "current_show", "podcast_episode", "current_track", "blank_title", "themes",
        "has_podcast", "is_current", "show_title", "episode_title", "show_url",
        "description", "track_title", "artist", "album", "release_year", "music_label",
        "is_currently_live", "theme_count", "theme_categories", "station_brand",
        *more,
    )


def latest_per_doc(docs: DataFrame) -> DataFrame:
    """Last write wins per document id: the record with the greatest offset.

    Expressed as an aggregate (``max_by``) rather than a window so that partial
    aggregation runs before the shuffle: a poll's records collapse map-side, and a
    document id never holds more than one poll's steps.
    """
    order = F.struct("offset", "partition")
    cols = [c for c in docs.columns if c != "doc_id"]
    return (docs.groupBy("doc_id")
            .agg(F.max_by(F.struct(*cols), order).alias("_d"))
            .select("doc_id", "_d.*"))


def upsert(history: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Stored documents whose id has no new version, plus every new document."""
    history = history.select(*DOCUMENT_COLUMNS)
    new_docs = new_docs.select(*DOCUMENT_COLUMNS)
    kept = history.join(new_docs.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(new_docs)


def latest_documents(messages: DataFrame) -> DataFrame:
    """The enriched document of each poll: that of its last record.

    Copies of a record give the same document, so they needn't be removed first, and only
    decoded fields are shuffled.
    """
    return latest_per_doc(enrich(with_decoded(messages)))


def index_snapshots(messages: DataFrame, history: DataFrame) -> DataFrame:
    """The index after upserting the topic's documents into the stored history."""
    new_docs = as_index_document(latest_documents(messages))
    return upsert(history, new_docs)


def reindex_days(messages: DataFrame, history: DataFrame, days=None) -> DataFrame:
    """Rebuild the given days from the topic; other days keep their stored rows.

    ``days`` is a list of dates; by default every day that accepted records fall on.
    """
    new_docs = as_index_document(latest_documents(messages))
    if days is None:
        touched = enrich(with_decoded(messages)).select("snapshot_date").distinct()
    else:
        touched = new_docs.sparkSession.createDataFrame(
            [(d,) for d in days], "snapshot_date date")
    kept = history.select(*DOCUMENT_COLUMNS).join(touched, "snapshot_date", "left_anti")
    rebuilt = new_docs.select(*DOCUMENT_COLUMNS).join(touched, "snapshot_date", "left_semi")
    return kept.unionByName(rebuilt).select(*DOCUMENT_COLUMNS)
