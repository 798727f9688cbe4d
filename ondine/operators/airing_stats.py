"""Aggregates over airings (the output of ``distinct_broadcasts``).

Every function takes the airings DataFrame and returns a small aggregate. Group keys are
stations, content types, days or hours; each aggregate is partial-combined map-side, so a
station that produces a large share of the airings only adds rows to the map-side
combine, never a large group to one reducer. Windows run only on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.functions import columns as C

CONTENT_TYPES = ("show", "music", "blank")


def _count_type(t: str):
    return F.count_if(F.col("content_type") == t)


def _top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank"):
    """Top ``k`` rows per group by ``order`` (a total order), numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def station_content_mix(airings: DataFrame) -> DataFrame:
    """Airings per station and content type, with subtotals, the total and shares."""
    cube = airings.cube("station_id", "content_type").agg(
        F.count("*").alias("airings"), F.grouping_id().alias("_g"))
    # _g: 0 = (station, type), 1 = (station, all types), 2 = (all stations, type), 3 = total
    everything = Window.partitionBy()
    per_station = Window.partitionBy("station_id", F.col("_g").isin(0, 1))
    total = F.max(F.when(F.col("_g") == 3, F.col("airings"))).over(everything)
    station_total = F.max(F.when(F.col("_g") == 1, F.col("airings"))).over(per_station)
    share = (F.when(F.col("_g") == 0, F.col("airings") / station_total)
             .when(F.col("_g") == 3, F.lit(1.0))
             .otherwise(F.col("airings") / total))
    return cube.select("station_id", "content_type", "airings", share.alias("share"))


def schedule_histogram(airings: DataFrame, interval_s: int = 3600) -> DataFrame:
    """Airings per start-time bucket and content type, empty buckets included.

    Buckets are aligned to the epoch. The bucket range is generated with
    ``spark.range`` between the first and last bucket, so it is distributed too.
    """
    spark = airings.sparkSession
    started = airings.filter(F.col("start_time").isNotNull()).withColumn(
        "_b", F.floor(F.unix_seconds("start_time") / interval_s) * interval_s)
    counts = started.groupBy("_b", "content_type").agg(F.count("*").alias("airings"))
    bounds = started.agg(F.min("_b").alias("lo"), F.max("_b").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "bucket_start timestamp, content_type string, airings bigint")
    grid = (spark.range(bounds["lo"] // interval_s, bounds["hi"] // interval_s + 1)
            .select((F.col("id") * interval_s).alias("_b"),
                    F.explode(F.array(*[F.lit(t) for t in CONTENT_TYPES])).alias("content_type")))
    return (grid.join(counts, ["_b", "content_type"], "left")
            .select(F.timestamp_seconds("_b").alias("bucket_start"), "content_type",
                    F.coalesce("airings", F.lit(0)).cast("bigint").alias("airings")))


def broadcast_metrics(airings: DataFrame) -> DataFrame:
    """Per station: airings, shows and mean duration (``end - start``, both bounds set)."""
    return airings.groupBy("station_id").agg(
        F.count("*").alias("airings"), _count_type("show").alias("shows"),
        F.avg("duration_s").alias("avg_duration_s"))


def music_talk_ratio(airings: DataFrame) -> DataFrame:
    """Music against talk (shows) per station, by count and by airtime; filler apart."""
    def secs(t):
        return F.coalesce(F.sum(F.when(F.col("content_type") == t, F.col("duration_s"))),
                          F.lit(0)).cast("bigint")
    agg = airings.groupBy("station_id").agg(
        _count_type("music").alias("music"), _count_type("show").alias("talk"),
        _count_type("blank").alias("blank"), secs("music").alias("music_s"),
        secs("show").alias("talk_s"), secs("blank").alias("blank_s"))
    return agg.withColumns({
        "count_ratio": F.try_divide(F.col("music").cast("double"), "talk"),
        "airtime_ratio": F.try_divide(F.col("music_s").cast("double"), "talk_s"),
    })


def distinct_theme_counts(airings: DataFrame, keys: list[str], name: str = "distinct_themes"):
    """Distinct theme paths per group, counted from (group, theme) pairs."""
    return (airings.select(*keys, F.explode(C.distinct_themes("themes")).alias("_t"))
            .groupBy(*keys).agg(F.count_distinct("_t").alias(name)))


def geo_distribution(airings: DataFrame, stations: DataFrame) -> DataFrame:
    """Content mix and theme variety of each local station with its coordinates."""
    local = C.broadcast_if_small(stations.filter(F.col("station_group") == "local")
                                 .select("station_id", "lat", "lon").dropDuplicates(["station_id"]))
    mine = airings.join(local, "station_id", "inner")
    counts = mine.groupBy("station_id", "lat", "lon").agg(
        F.count("*").alias("airings"), _count_type("show").alias("shows"),
        _count_type("music").alias("music"), _count_type("blank").alias("blanks"))
    themes = distinct_theme_counts(mine, ["station_id"])
    return (counts.join(themes, "station_id", "left")
            .withColumn("distinct_themes", F.coalesce("distinct_themes", F.lit(0)).cast("bigint")))


def podcast_availability(airings: DataFrame) -> DataFrame:
    """Per station with shows: shows, shows with a podcast episode, rate, mean length."""
    shows = airings.filter(F.col("content_type") == "show")
    pod = F.coalesce(F.col("has_podcast"), F.lit(False))
    return shows.groupBy("station_id").agg(
        F.count("*").alias("shows"), F.count_if(pod).alias("with_podcast"),
        F.avg(F.when(pod, F.col("podcast_duration"))).alias("avg_episode_s"),
    ).withColumn("podcast_rate", F.col("with_podcast") / F.col("shows")).select(
        "station_id", "shows", "with_podcast", "podcast_rate", "avg_episode_s")


def top_shows_per_station(airings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` shows with most airtime on each station (ties by title)."""
    shows = airings.filter((F.col("content_type") == "show") & F.col("show_title").isNotNull()
                           & F.col("duration_s").isNotNull())
    agg = shows.groupBy("station_id", "show_title").agg(
        F.sum("duration_s").alias("airtime_s"), F.count("*").alias("airings"))
    return _top_k(agg, ["station_id"], [F.col("airtime_s").desc(), F.col("show_title")], k)


def station_daily_report(airings: DataFrame) -> DataFrame:
    """One row per station and UTC day of start: counts, airtime, podcasts, themes."""
    a = airings.filter(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    shows = _count_type("show")
    pod = F.count_if((F.col("content_type") == "show") & F.coalesce("has_podcast", F.lit(False)))
    counts = a.groupBy("station_id", "day").agg(
        F.count("*").alias("airings"), shows.alias("shows"), _count_type("music").alias("music"),
        _count_type("blank").alias("blanks"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("bigint").alias("airtime_s"),
        F.avg("duration_s").alias("avg_duration_s"), pod.alias("with_podcast"))
    counts = counts.withColumn("podcast_rate", F.try_divide(
        F.col("with_podcast").cast("double"), "shows"))
    themes = distinct_theme_counts(a, ["station_id", "day"])
    return (counts.join(themes, ["station_id", "day"], "left")
            .withColumn("distinct_themes", F.coalesce("distinct_themes", F.lit(0)).cast("bigint")))


def _music(airings: DataFrame) -> DataFrame:
    return airings.filter((F.col("content_type") == "music") & F.col("start_time").isNotNull())


def artist_plays(airings: DataFrame) -> DataFrame:
    """Music plays and distinct artist names per station and UTC hour."""
    m = _music(airings).withColumn("hour_start", F.date_trunc("hour", "start_time"))
    rows = m.select("station_id", "hour_start",
                    F.posexplode_outer("artists").alias("_pos", "_artist"))
    return rows.groupBy("station_id", "hour_start").agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("plays"),
        F.count_distinct("_artist").alias("distinct_artists"))


def approx_distinct_artists(airings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Plays and an approximate (HyperLogLog++) count of distinct artists per station/day.

    The sketch has a fixed size per group whatever the number of plays, so the cost
    stays flat as a station's history grows.
    """
    m = _music(airings).withColumn("day", F.to_date("start_time"))
    rows = m.select("station_id", "day", F.posexplode_outer("artists").alias("_pos", "_artist"))
    return rows.groupBy("station_id", "day").agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("plays"),
        F.approx_count_distinct("_artist", rsd).alias("approx_artists"))


def top_tracks(airings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played recordings (track ids) on each station."""
    m = airings.filter((F.col("content_type") == "music") & F.col("track_id").isNotNull())
    agg = m.groupBy("station_id", "track_id").agg(
        F.count("*").alias("plays"), F.min("title").alias("title"))
    return _top_k(agg, ["station_id"], [F.col("plays").desc(), F.col("track_id")], k).select(
        "station_id", "track_id", "plays", "rank", "title")


def duration_quantiles(airings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of airing duration per content type (bounded-size sketch)."""
    d = airings.filter(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("content_type").agg(F.count("*").alias("airings"), q.alias("_q")).select(
        "content_type", "airings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def filter_facets(airings: DataFrame, stations=(), types=("show",), themes=("musique",)):
    """Airings matching optional station, content-type and theme filters.

    A theme filter ``p`` matches ``p`` itself and every descendant ``p/...``; an empty
    list does not filter.
    """
    cond = F.lit(True)
    if stations:
        cond = cond & F.col("station_id").isin(list(stations))
    if types:
        cond = cond & F.col("content_type").isin(list(types))
    if themes:
        wanted = F.array(*[F.lit(p) for p in themes])
        cond = cond & F.exists(F.coalesce("themes", F.array().cast("array<string>")),
                               lambda t: F.exists(wanted, lambda p: (t == p) | t.startswith(
                                   F.concat(p, F.lit("/")))))
    return airings.filter(cond)
