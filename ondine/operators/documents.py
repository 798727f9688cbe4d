"""Queries over the stored index of documents (one per station and poll, by day).

These are the index's own requests: counts, term facets, field search, recent and
newest documents, and per-day fill statistics. Filters on ``snapshot_date`` are
partition filters on a day-partitioned table, so only the days that can match are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.operators.airing_stats import filter_facets
from ondine.operators.airings import instant, latest_instant

FACET_FIELDS = ("content_type", "station_brand")


def count_documents(index: DataFrame) -> DataFrame:
    return index.agg(F.count("*").alias("documents"))


def top_terms(index: DataFrame, field: str = "station_brand", size: int = 10) -> DataFrame:
    """The ``size`` most frequent non-null values of ``field`` (count desc, value asc)."""
    return (index.filter(F.col(field).isNotNull()).groupBy(F.col(field).alias("term"))
            .agg(F.count("*").alias("doc_count"))
            .orderBy(F.col("doc_count").desc(), F.col("term")).limit(size))


def count_existing(index: DataFrame, field: str = "location") -> DataFrame:
    """Documents whose ``field`` is not null (an empty array or text counts as present)."""
    return index.agg(F.lit(field).alias("field"), F.count(F.col(field)).alias("documents"))


def index_overview(index: DataFrame, size: int = 10) -> DataFrame:
    """Top content types, top brands and documents with a location, in one scan.

    Grouping sets compute both facets and the location count from a single pass; the
    per-facet top ``size`` then runs on the aggregated rows.
    """
    g = index.groupingSets([["content_type"], ["station_brand"], []],
                           "content_type", "station_brand").agg(
        F.count("*").alias("doc_count"), F.count("location").alias("_loc"),
        F.grouping_id().alias("_g"))
    # _g: 1 = by content_type, 2 = by station_brand, 3 = all documents
    facets = g.select(
        F.when(F.col("_g") == 1, "content_type").when(F.col("_g") == 2, "station_brand")
        .otherwise("location").alias("facet"),
        F.when(F.col("_g") == 1, F.col("content_type"))
        .when(F.col("_g") == 2, F.col("station_brand")).alias("term"),
        F.when(F.col("_g") == 3, F.col("_loc")).otherwise(F.col("doc_count")).alias("doc_count"))
    terms = facets.filter((F.col("facet") == "location") | F.col("term").isNotNull())
    w = Window.partitionBy("facet").orderBy(F.col("doc_count").desc(), F.col("term"))
    return (terms.withColumn("_r", F.row_number().over(w))
            .filter((F.col("_r") <= size) | (F.col("facet") == "location")).drop("_r"))


def recent_documents(index: DataFrame, as_of=None, span_s: int = 300) -> DataFrame:
    """Documents with ``event_time >= as_of - span`` (no upper bound, as the dashboard).

    The day bound is added as a second predicate on ``snapshot_date`` so that the scan
    skips older day partitions.
    """
    if as_of is None:
        newest = index.agg(F.max("snapshot_date")).first()[0]  # needs no file's rows but the days
        as_of = latest_instant(index.filter(F.col("snapshot_date") == F.lit(newest)), "event_time")
    if as_of is None:
        return index.limit(0)
    lower = instant(as_of) - F.expr(f"INTERVAL {int(span_s)} SECONDS")
    return index.filter((F.col("snapshot_date") >= F.to_date(lower))
                        & (F.col("event_time") >= lower))


def field_match(index: DataFrame, field: str, value) -> DataFrame:
    """Documents whose ``field`` equals ``value`` exactly (null never matches)."""
    return index.filter(F.col(field) == F.lit(value))


def brand_documents(index: DataFrame, value: str = "Lumen Région") -> DataFrame:
    """Documents of one brand (exact text; a null brand never matches)."""
    return field_match(index, "station_brand", value)


def latest_documents(index: DataFrame, n: int = 5, recent_span_s: int | None = None,
                     as_of=None) -> DataFrame:
    """The ``n`` newest documents, ties by doc id; ranked from 1.

    With ``recent_span_s`` the candidates are first limited to :func:`recent_documents`
    (the dashboard's "latest 10 of the last minutes").
    """
    if recent_span_s is not None:
        index = recent_documents(index, as_of, recent_span_s)
    top = index.orderBy(F.col("event_time").desc(), F.col("doc_id")).limit(n)
    w = Window.orderBy(F.col("event_time").desc(), F.col("doc_id"))
    return top.withColumn("rank", F.row_number().over(w))


def retain_days(index: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Rows with ``snapshot_date > as_of - days``; later days are kept too."""
    if as_of is None:
        as_of = index.agg(F.max("snapshot_date")).first()[0]
    if as_of is None:
        return index
    return index.filter(F.col("snapshot_date") > F.date_sub(F.lit(str(as_of)).cast("date"), days))


def index_daily_counts(index: DataFrame) -> DataFrame:
    """Documents per day and brand (null brand is its own group), with breakdowns."""
    def n(t):
        return F.count_if(F.col("content_type") == t)
    return index.groupBy("snapshot_date", "station_brand").agg(
        F.count("*").alias("documents"), F.count_distinct("station_id").alias("stations"),
        n("show").alias("shows"), n("music").alias("music"), n("blank").alias("blanks"),
        F.count("location").alias("with_location"))


def dashboard_panels(index: DataFrame, as_of=None, span_s: int = 900, stations=(), types=(), themes=()) -> DataFrame:
    """All panels of the live dashboard over the documents of ``[as_of - span, as_of]``.

    Panels: ``playing`` (what each station airs, with its number of documents), ``map`` (the
    local stations among them), ``music`` (the music network's tracks) and ``themes``.
    """
    if as_of is None:
        newest = index.agg(F.max("snapshot_date")).first()[0]
        as_of = latest_instant(index.filter(F.col("snapshot_date") == F.lit(newest)), "event_time")
    shown = recent_documents(index, as_of, span_s) if as_of is not None else index.limit(0)
    if as_of is not None:
        shown = shown.filter((F.col("event_time") <= instant(as_of)) & (F.col("snapshot_date") <= F.to_date(instant(as_of))))
    shown = filter_facets(shown, stations, types, themes)
    label = (F.when(F.col("content_type") == "show", F.col("episode_title"))
             .when(F.col("content_type") == "music", F.col("track_title"))
             .when(F.col("content_type") == "blank", F.col("blank_title")))
    latest = F.struct(label.alias("label"), "content_type", "is_local_station", "location")
    playing = shown.groupBy(F.col("station_id").alias("item")).agg(
        F.max_by(latest, F.struct("event_time", "doc_id")).alias("now"), F.count("*").alias("documents"))
    panels = F.array_compact(F.array(
        F.lit("playing"), F.when(F.col("now.is_local_station"), "map"),
        F.when((F.col("now.content_type") == "music") & F.col("item").startswith("ONDA"), "music")))
    on_map = F.col("panel") == "map"
    stations_now = playing.withColumn("panel", F.explode(panels)).select(
        "panel", "item", "now.label", "documents", F.when(on_map, F.col("now.location.lat")).alias("lat"),
        F.when(on_map, F.col("now.location.lon")).alias("lon"))
    tags = (shown.select(F.explode(F.array_distinct("themes")).alias("item")).where("item is not null")
            .groupBy("item").agg(F.count("*").alias("documents")).withColumn("panel", F.lit("themes")))
    return stations_now.unionByName(tags, allowMissingColumns=True)
