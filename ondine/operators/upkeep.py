"""Upkeep of the stored index: recompute derived fields, and audit it against the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine.functions import columns as C


def derived_fields() -> dict:
    """The derived fields of a stored document, from its own other fields.

    A stored artist or album stays unless it is an unresolved placeholder, so that running
    this again changes nothing.
    """
    track, show = F.col("current_track"), F.col("current_show")
    return {
        "station_brand": C.station_brand("station_id"),
        "theme_count": F.array_size("themes").cast("int"),
        "theme_categories": C.theme_categories("themes"),
        "is_currently_live": C.between_closed(*[
            C.parse_iso(c) for c in ("snapshot_time", "broadcast_start", "broadcast_end")]),
        "artist": F.coalesce(C.scrub_placeholder("artist"),
                             C.scrub_placeholder(F.array_join(track["artists"], ", "))),
        "album": F.coalesce(C.scrub_placeholder("album"), C.scrub_placeholder(track["album"])),
        "show_title": C.scrub_placeholder(show["show_title"]),
        "episode_title": C.scrub_placeholder(show["title"]),
        "track_title": C.scrub_placeholder(track["title"]),
    }


def with_derived_fields(index: DataFrame) -> DataFrame:
    """Every stored document with its derived fields recomputed; ``changed`` tells whether
    one of them differs from what was stored."""
    fields = derived_fields()
    live = fields["is_currently_live"]
    known = F.col("broadcast_start").isNotNull() & F.col("broadcast_end").isNotNull()
    fields["is_currently_live"] = F.when(known, live)
    same = F.lit(True)
    for name, value in fields.items():
        same = same & F.col(name).eqNullSafe(value)
    return index.withColumns({**fields, "changed": ~same})


def compare_with_topic(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per document id of either side: its days and the ``finding``.

    ``expected`` are the documents that the topic gives, ``stored`` those of the index. A
    document is ``missing``, ``outdated``, ``current`` or, without a source record, ``orphaned``.
    """
    compared = F.struct("step_id", "content_type", "themes", "has_podcast").alias("content")
    e = expected.select("doc_id", F.col("snapshot_date").alias("expected_date"), F.lit(True).alias("is_expected"),
                        compared).alias("e")
    s = stored.select("doc_id", F.col("snapshot_date").alias("stored_date"), F.lit(True).alias("is_stored"),
                      compared).alias("s")
    return e.join(s, "doc_id", "full").select(
        "doc_id", "expected_date", "stored_date", "is_expected", "is_stored",
        F.when(F.col("is_stored").isNull(), "missing").when(F.col("is_expected").isNull(), "orphaned")
        .when(F.col("e.content").eqNullSafe(F.col("s.content")), "current").otherwise("outdated").alias("finding"))


def daily_findings(compared: DataFrame) -> DataFrame:
    """Counts of :func:`compare_with_topic` per day, and whether the day needs a rebuild.

    Documents count on the day that each side gives them; a null date is a day of its own.
    """
    sides = compared.select("finding", F.explode(F.array(
        F.struct(F.col("expected_date").alias("snapshot_date"), F.lit(True).alias("from_topic"),
                 F.col("is_expected").alias("present")),
        F.struct(F.col("stored_date").alias("snapshot_date"), F.lit(False).alias("from_topic"),
                 F.col("is_stored").alias("present")))).alias("side")).select("finding", "side.*").where("present")
    counts = sides.groupBy("snapshot_date").agg(
        F.count_if("from_topic").alias("expected"), F.count_if(~F.col("from_topic")).alias("stored"),
        *[F.count_if(F.col("from_topic") & (F.col("finding") == f)).alias(f) for f in ("missing", "outdated", "current")],
        F.count_if(F.col("finding") == "orphaned").alias("orphaned"))
    return counts.withColumn("rebuild", F.expr("missing + outdated > 0"))
