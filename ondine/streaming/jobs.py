"""Structured Streaming jobs: the same DataFrame functions as the batch jobs, run on
newly landed files (or a Kafka topic), with checkpointed progress.

Every job writes through ``foreachBatch`` into a Parquet table in such a way that a replayed
micro-batch (after a failure between the write and the commit of progress) changes nothing
for readers. Windowed reports append each batch's records once to
a day-partitioned table beside the report, compute the windows that the batch touches from
it, and upsert those. Nothing is dropped for being late, no state grows with the history,
and the final table equals the batch aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ondine import schemas
from ondine.functions import columns as C
from ondine.operators import airings as A
from ondine.operators import collect as CO
from ondine.operators import index as I
from ondine.operators import messages as M
from ondine.operators import monitoring as MO
from ondine.session import prepare
from ondine.sources import sinks
from ondine.sources import tables as T


#: Micro-batches after which the index's days are checked for many small files.
COMPACT_EVERY = 100


# ---------------------------------------------------------------------------- sources

def read_topic_stream(spark: SparkSession, path: str, kafka: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records as a stream: from Kafka when ``kafka`` options are given, else from
    landed Parquet files with the same columns (key, value, partition, offset, timestamp)."""
    prepare(spark)
    if kafka:
        r = spark.readStream.format("kafka")
        for k, v in kafka.items():
            r = r.option(k, v)
        return r.load().select(F.col("key").cast("string"), F.col("value").cast("string"),
                               "partition", "offset", "timestamp")
    r = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def read_response_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed grid responses as a stream of new files, with the declared schema."""
    prepare(spark)
    r = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _start(df: DataFrame, batch_fn, checkpoint: str, trigger: dict | None,
           mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.foreachBatch(batch_fn).start()


# ------------------------------------------------------------------------- indexing

def index_stream(spark: SparkSession, topic_path: str, index_path: str, rejects_path: str,
                 checkpoint: str, trigger: dict | None = None, echo: bool | Callable[[str], None] = False,
                 kafka: dict | None = None, max_files_per_trigger: int | None = None):
    """Continuously decode, enrich and upsert topic records into the day-partitioned index.

    Each micro-batch appends a version of every document that it has records of; read the
    index with :func:`ondine.sources.tables.read_index`. Days with many files are merged every
    ``COMPACT_EVERY`` batches. Rejected records are merged into ``rejects_path`` by (partition,
    offset), so a replay never writes them twice. ``is_currently_live`` uses each document's
    own snapshot time. ``echo`` prints every enriched document where it is processed; it may be
    a function that takes the lines.
    """
    records = read_topic_stream(spark, topic_path, kafka, max_files_per_trigger)

    def batch(df: DataFrame, epoch: int) -> None:
        decoded = I.with_decoded(df).persist()
        bad = (decoded.filter(F.col("reason").isNotNull())
               .select("partition", "offset", "key", "value", "timestamp", "reason")
               .withColumn("snapshot_date", F.to_date("timestamp")))
        sinks.append_new(bad, rejects_path, ["partition", "offset"])
        if echo:
            sinks.print_rows(I.as_index_document(I.enrich(decoded)), print if echo is True else echo)
        sinks.append_versions(I.as_stored_document(I.latest_per_doc(I.enrich(decoded))), index_path)
        decoded.unpersist()
        if epoch % COMPACT_EVERY == COMPACT_EVERY - 1:
            sinks.compact_days(T.read_versions(df.sparkSession, index_path), index_path, ["doc_id"])

    return _start(records, batch, checkpoint, trigger)


def seed_index(history: DataFrame, index_path: str) -> None:
    """Write stored documents as the starting day-partitioned index."""
    sinks.overwrite_days(history.select(*I.DOCUMENT_COLUMNS), index_path)


# ------------------------------------------------------------------------ collection

def collect_stream(spark: SparkSession, responses_path: str, stations: DataFrame,
                   observations_path: str, triage_path: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Continuously normalise newly landed responses into observations.

    Observations are appended by key (station, snapshot time, step position), so a
    response landed twice or late yields its rows once; every failed or empty response
    is recorded with its triage status. The roster is a static, broadcast table.
    """
    stream = read_response_stream(spark, responses_path, max_files_per_trigger)

    def batch(df: DataFrame, _epoch: int) -> None:
        triaged = CO.with_triage(CO.distinct_responses(df))
        sinks.append_new(CO.failed_responses(triaged), triage_path, ["station_id", "polled_at"])
        obs = CO.normalize_steps(CO.explode_steps(triaged), stations).select(
            *CO.OBSERVATION_COLUMNS).withColumn("snapshot_date", F.to_date("snapshot_time"))
        sinks.append_new(obs, observations_path, ["station_id", "snapshot_time", "step_pos"])

    return _start(stream, batch, checkpoint, trigger)


# ------------------------------------------------------------------- windowed reports

def _accepted(records: DataFrame) -> DataFrame:
    """Accepted, enriched records; ``airing`` is null where a record doesn't identify one."""
    docs = A.with_airing_key(I.enrich(I.with_decoded(records)), keep_all=True)
    return docs.withColumn("airing", F.when(
        F.coalesce("step_id", "start_key").isNotNull(), F.to_json(F.struct("station_id", "step_id", "start_key"))))


def _window_stream(records: DataFrame, report: Callable[[DataFrame], DataFrame], window: str,
                   key: list[str], out_path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Keep ``report`` up to date per event-time window (of a day at most), late records included.

    ``report`` aggregates all records of some windows by ``window_start, window_end`` and
    more. The records lie in ``<out_path>_records``, each once by partition and offset.
    """
    def batch(df: DataFrame, _epoch: int) -> None:
        spark = df.sparkSession
        seen = (_accepted(df).filter(F.col("event_time").isNotNull())
                .withColumn("_w", F.window("event_time", window))
                .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                        "partition", "offset", "station_id", "airing", "is_current", "content_type", "themes",
                        "has_podcast", F.col("podcast_episode.duration").alias("podcast_duration"),
                        (F.unix_seconds("broadcast_end_time") - F.unix_seconds("broadcast_start_time"))
                        .alias("duration_s"), F.to_date("_w.start").alias("snapshot_date")).persist())
        sinks.append_new(seen, f"{out_path}_records", ["partition", "offset"])
        if not seen.isEmpty():
            touched = seen.select("snapshot_date", "window_start").distinct()
            whole = spark.read.parquet(f"{out_path}_records").join(
                touched, ["snapshot_date", "window_start"], "left_semi")
            sinks.upsert_by_key(report(whole).withColumn("snapshot_date", F.to_date("window_start")), out_path, key)
        seen.unpersist()

    return _start(records, batch, checkpoint, trigger)


def station_activity_stream(records: DataFrame, out_path: str, checkpoint: str,
                            trigger: dict | None = None):
    """Observations and distinct airings per station per 5-minute window."""
    def report(a: DataFrame) -> DataFrame:
        return a.groupBy("window_start", "window_end", "station_id").agg(
            F.count(F.lit(1)).alias("observations"), F.count_distinct("airing").alias("airings"))
    return _window_stream(records, report, "5 minutes", ["window_start", "station_id"], out_path, checkpoint, trigger)


def live_themes_stream(records: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None):
    """Distinct on-air airings per theme per 5-minute window."""
    def report(a: DataFrame) -> DataFrame:
        live = a.filter("is_current and airing is not null")
        return (live.select("window_start", "airing", F.explode(F.array_distinct("themes")).alias("theme"))
                .groupBy("window_start", "theme").agg(F.count_distinct("airing").alias("airings")))
    return _window_stream(records, report, "5 minutes", ["window_start", "theme"], out_path, checkpoint, trigger)


def music_talk_stream(records: DataFrame, out_path: str, checkpoint: str,
                      trigger: dict | None = None):
    """Hourly distinct on-air music, talk and filler airings per station."""
    def n(t):
        return F.count_distinct(F.when(F.col("content_type") == t, F.col("airing")))

    def report(a: DataFrame) -> DataFrame:
        return (a.filter("is_current and airing is not null").groupBy("window_start", "station_id")
                .agg(n("music").alias("music"), n("show").alias("talk"), n("blank").alias("blank"))
                .withColumn("count_ratio", F.try_divide(F.col("music").cast("double"), F.col("talk"))))
    return _window_stream(records, report, "1 hour", ["window_start", "station_id"], out_path, checkpoint, trigger)


def theme_pairs_stream(records: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None):
    """Hourly co-occurring theme pairs over on-air records, counted by distinct airing."""
    def report(a: DataFrame) -> DataFrame:
        return (a.filter("is_current and airing is not null")
                .select("window_start", "airing", F.explode(C.theme_pairs("themes")).alias("_p"))
                .groupBy("window_start", F.col("_p.theme_a").alias("theme_a"), F.col("_p.theme_b").alias("theme_b"))
                .agg(F.count_distinct("airing").alias("airings")))
    return _window_stream(records, report, "1 hour", ["window_start", "theme_a", "theme_b"], out_path, checkpoint,
                          trigger)


def now_playing_stream(records: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None):
    """Per station, the latest record reported on air (greatest snapshot, then offset).

    The state is one row per station. Readers still compare ``end_time`` with their
    own clock. Refreshed every minute by default.
    """
    a = _accepted(records).filter("is_current and airing is not null")
    latest = F.max_by(F.struct(
        "step_id", "snapshot_time", "content_type",
        F.when(F.col("content_type") == "show", F.col("episode_title"))
        .when(F.col("content_type") == "music", F.col("track_title"))
        .when(F.col("content_type") == "blank", F.col("blank_title")).alias("title"),
        F.col("broadcast_end_time").alias("end_time")), F.struct("snapshot_ts", "offset"))
    agg = a.groupBy("station_id").agg(latest.alias("_l"), F.max("event_time").alias("_t")) \
           .select("station_id", "_l.*", "_t")

    def batch(df: DataFrame, _epoch: int) -> None:
        sinks.upsert_by_key(df.withColumn("snapshot_date", F.lit("all")).drop("_t"),
                            out_path, ["station_id"])
    return _start(agg, batch, checkpoint, trigger or {"processingTime": "1 minute"},
                  mode="update")


def cycle_report_stream(responses: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Per-cycle collector counters maintained as response files land.

    Each response is kept once, by station and poll instant, as a small row in
    ``<out_path>_responses``. A micro-batch counts those cycles again that it has new
    responses of, so a response may land twice or at any time later, and no state grows.
    """
    def batch(df: DataFrame, _epoch: int) -> None:
        spark = df.sparkSession
        # Partitions of 288 cycles, a day of them: a batch rewrites only those that it touches.
        seen = CO.with_triage(df).select(
            "cycle_id", "station_id", "polled_at", CO.kept_step_count().cast("bigint").alias("docs"), "counted_request",
            F.expr("cycle_id div 288").alias("snapshot_date")).persist()
        sinks.append_new(seen, f"{out_path}_responses", ["station_id", "polled_at"])
        if not seen.isEmpty():
            whole = spark.read.parquet(f"{out_path}_responses").join(
                seen.select("snapshot_date", "cycle_id").distinct(), ["snapshot_date", "cycle_id"], "left_semi")
            sinks.upsert_by_key(whole.groupBy("snapshot_date", "cycle_id").agg(
                F.count(F.lit(1)).alias("stations_polled"),
                F.count_distinct(F.when(F.col("docs") > 0, F.col("station_id"))).alias("stations_with_docs"),
                F.sum("docs").alias("documents"), F.count_if("counted_request").alias("requests")), out_path, ["cycle_id"])
        seen.unpersist()

    return _start(responses, batch, checkpoint, trigger)


def dedup_airings_stream(records: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None):
    """Emit each airing once, with the values of its record of least offset.

    Spark's state store remembers every airing by its identity: an airing whose start moves to
    another day, or that is reported again after any time, isn't emitted again. Each
    micro-batch writes the airings that it is the first to see into a folder of its own, so a
    replayed one replaces what it wrote. The state is one small row per airing, on disk.
    """
    first = F.min_by(F.struct("broadcast_start", "content_type", F.col("snapshot_time").alias("first_snapshot"), "offset"),
                     F.struct("offset", "partition"))
    # The current time is that of the micro-batch, also when it is replayed.
    new = (_accepted(records).filter("airing is not null").withColumn("_now", F.current_timestamp())
           .groupBy("station_id", "step_id", "start_key")
           .agg(first.alias("_first"), F.min("_now").alias("_seen")).where(F.col("_seen") == F.current_timestamp())
           .select("station_id", "step_id", "start_key", "_first.*"))

    def batch(df: DataFrame, epoch: int) -> None:
        df.hint("rebalance").write.mode("overwrite").parquet(f"{out_path}/batch={epoch}")
    return _start(new, batch, checkpoint, trigger, mode="update")


def lateness_stream(records: DataFrame, out_path: str, checkpoint: str,
                    trigger: dict | None = None, delay_s: int = 600, tick_s: int = 60):
    """Keep records no more than ``delay_s`` behind the stream's event time, and those dropped apart.

    The watermark follows the greatest snapshot time of earlier arrival ticks, as in
    :func:`ondine.operators.monitoring.with_lateness`. Each micro-batch stores its ticks in
    ``<out_path>_ticks``, from which the next ones and restarts go on. So the same records are
    dropped whatever the micro-batches' sizes. Dropped records go to ``<out_path>_dropped``.
    """
    def batch(df: DataFrame, _epoch: int) -> None:
        spark = df.sparkSession
        docs = _accepted(df).select("partition", "offset", "station_id", "snapshot_time", "snapshot_ts", "event_time",
                                    "timestamp", F.to_date("timestamp").alias("snapshot_date")).persist()
        ticks_path = f"{out_path}_ticks"
        earlier = spark.read.parquet(ticks_path) if sinks.exists(spark, ticks_path) else None
        flagged = MO.with_lateness(docs, delay_s, tick_s, earlier).persist()
        for path, rows in ((out_path, ~F.col("dropped")), (f"{out_path}_dropped", F.col("dropped"))):
            sinks.append_new(flagged.where(rows).drop("dropped", "snapshot_ts"), path, ["partition", "offset"])
        MO.arrival_ticks(docs, tick_s).coalesce(1).write.mode("append").parquet(ticks_path)
        flagged.unpersist()
        docs.unpersist()
    return _start(records, batch, checkpoint, trigger)


# Metrics kept per (hour window, station) from the set of distinct on-air airings seen.
WINDOWED_METRICS = ("broadcast_metrics", "podcast_availability", "geo_distribution")


def _airing_set_metrics(metric: str):
    """Columns derived from the window's set ``_s`` of airing structs.

    The same airing can appear more than once in the set when a later sighting filled in
    a field (a podcast episode); sorting puts an airing's structs together and keeping
    the last of each run leaves one struct per airing (with the podcast if any sighting
    had it).
    """
    ordered = F.array_sort(F.col("_s"))
    s = F.filter(ordered, lambda x, i: F.coalesce(
        F.try_element_at(ordered, i + 2)["airing"] != x["airing"], F.lit(True)))
    shows = F.filter(s, lambda x: x["content_type"] == "show")

    def count(arr):
        return F.size(arr).cast("bigint")

    def mean(arr, field):
        vals = F.filter(F.transform(arr, lambda x: x[field].cast("double")), lambda v: v.isNotNull())
        return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, v: a + v)
                      / F.size(vals))
    if metric == "broadcast_metrics":
        return [count(s).alias("airings"), count(shows).alias("shows"),
                mean(s, "duration_s").alias("avg_duration_s")]
    if metric == "podcast_availability":
        pod = F.filter(shows, lambda x: F.coalesce(x["has_podcast"], F.lit(False)))
        return [count(shows).alias("shows"), count(pod).alias("with_podcast"),
                F.try_divide(count(pod).cast("double"), count(shows)).alias("podcast_rate"),
                mean(pod, "podcast_duration").alias("avg_episode_s")]
    if metric == "geo_distribution":
        def of(t):
            return count(F.filter(s, lambda x: x["content_type"] == t))
        return [count(s).alias("airings"), of("show").alias("shows"), of("music").alias("music"),
                of("blank").alias("blanks"),
                F.size(F.array_distinct(F.flatten(F.transform(s, lambda x: x["themes"]))))
                .cast("bigint").alias("distinct_themes")]
    raise ValueError(f"metric must be one of {WINDOWED_METRICS}")


def metrics_stream(records: DataFrame, metric: str, out_path: str, checkpoint: str,
                   stations: DataFrame | None = None, window: str = "1 hour",
                   trigger: dict | None = None):
    """Windowed forms of the per-station airing metrics over on-air records.

    ``metric`` is ``broadcast_metrics`` (airings, shows, mean duration),
    ``podcast_availability`` (shows with a podcast, rate, mean episode length) or
    ``geo_distribution`` (content mix and theme variety of local stations; needs the
    roster). A window's report comes from the set of distinct airings seen on air,
    each a small struct, so repeated sightings count once and every metric derives from
    the set; the changed windows are upserted.
    """
    local = None
    if metric == "geo_distribution":
        if stations is None:
            raise ValueError("geo_distribution needs the station roster")
        local = (stations.filter(F.col("station_group") == "local").select("station_id", "lat", "lon")
                 .dropDuplicates(["station_id"]))
    airing = F.struct("airing", "content_type", "duration_s", "has_podcast", "podcast_duration",
                      F.coalesce(F.array_distinct("themes"), F.array().cast("array<string>")).alias("themes"))

    def report(a: DataFrame) -> DataFrame:
        live = a.filter("is_current and airing is not null")
        place = [] if local is None else ["lat", "lon"]
        live = live if local is None else live.join(local, "station_id")
        return (live.groupBy("window_start", "station_id", *place).agg(F.collect_set(airing).alias("_s"))
                .select("window_start", "station_id", *place, *_airing_set_metrics(metric)))
    return _window_stream(records, report, window, ["window_start", "station_id"], out_path, checkpoint, trigger)


def publish_stream(spark: SparkSession, responses_path: str, stations: DataFrame,
                   checkpoint: str, topic: str | None = None, folder: str | None = None,
                   kafka_options: dict | None = None, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, failed_path: str | None = None):
    """One collection cycle per micro-batch: read newly landed responses, triage,
    normalise, encode and publish keyed messages.

    Progress is checkpointed, so after a stop the job resumes with the first response
    file not yet published. Within a batch each station's messages are written in
    (snapshot, step position) order, so a poll's steps keep their grid order in the
    station's topic partition. A send that still fails after the producer's retries
    fails the batch, which stops the query with the error instead of retrying forever.
    ``folder`` stands in for the topic; a message that is published there again, by a
    replayed batch or a response that landed twice, is a copy of the same record. Responses
    without usable steps are kept in ``failed_path`` with their triage status.
    """
    stream = read_response_stream(spark, responses_path, max_files_per_trigger)

    def batch(df: DataFrame, _epoch: int) -> None:
        triaged = CO.with_triage(CO.distinct_responses(df))
        if failed_path is not None:
            sinks.append_new(CO.failed_responses(triaged), failed_path, ["station_id", "polled_at"])
        msgs = (M.encode_messages(CO.normalize_steps(CO.explode_steps(triaged), stations))
                .repartition("key", "snapshot_time").sortWithinPartitions("key", "snapshot_time", "step_pos"))
        if topic is not None:
            sinks.write_topic(msgs, topic=topic, options=kafka_options)
        else:
            sinks.write_topic(M.as_topic_records(msgs), path=folder)

    return _start(stream, batch, checkpoint, trigger)


def realtime_metrics_stream(records: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                            window: str = "5 minutes") -> StreamingQuery:
    """Keep all metrics of the live analytics up to date with one run over the topic.

    Per window of snapshot time, one row per metric and subject (see :func:`window_metrics`).
    Each micro-batch appends the latest state of every airing that it saw in a window to
    ``<out_path>_airings``, computes the metrics of the windows that it touched from there, and
    appends those. :func:`read_metrics` reads the last ones of each window. Records may come
    however late, and a replayed micro-batch changes nothing.
    """
    airing = ["snapshot_date", "window_start", "station_id", "airing"]
    state = ["content_type", "duration_s", "has_podcast", "is_current", "is_local_station", "themes"]

    def latest(df: DataFrame) -> DataFrame:
        return (df.groupBy(*airing).agg(F.max_by(F.struct(*state), "place").alias("state"), F.max("place").alias("place"))
                .select(*airing, "state.*", "place"))

    def batch(df: DataFrame, epoch: int) -> None:
        start = F.window("snapshot_ts", window)["start"]
        seen = latest(
            _accepted(df).where("airing is not null and snapshot_ts is not null").withColumn("window_start", start)
            .withColumns({"snapshot_date": F.to_date("window_start"), "place": F.struct("snapshot_ts", "offset", "partition"),
                          "duration_s": (F.unix_micros("broadcast_end_time") - F.unix_micros("broadcast_start_time")) / 1e6})).persist()
        seen.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(f"{out_path}_airings")
        stored = df.sparkSession.read.schema(seen.schema).parquet(f"{out_path}_airings")
        touched = seen.select("snapshot_date", "window_start").distinct()
        metrics = window_metrics(latest(stored.join(touched, ["snapshot_date", "window_start"], "left_semi")))
        (metrics.withColumns({"snapshot_date": F.to_date("window_start"), "batch": F.lit(epoch)})
         .hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(out_path))
        seen.unpersist()

    return _start(records, batch, checkpoint, trigger)


def window_metrics(airings: DataFrame) -> DataFrame:
    """``window_start, metric, subject, value`` from one row per window and airing.

    With a station as subject: ``airings``; ``mean_duration_s``; ``podcast_rate``, the share of
    shows with a podcast; ``live``, airings on air when polled; ``local_show``, ``local_music``
    and ``local_blank``, airings of local stations by type. With a theme as subject: ``theme``,
    the airings that carry it. Counts of zero, and means over nothing, have no row.
    """
    is_show = F.col("content_type") == "show"
    counts = {"airings": F.count("*"), "live": F.count_if("is_current")} | {
        f"local_{kind}": F.count_if(F.col("is_local_station") & (F.col("content_type") == kind)) for kind in ("show", "music", "blank")}
    means = {"mean_duration_s": F.avg("duration_s"),
             "podcast_rate": F.avg(F.when(is_show, F.coalesce(F.col("has_podcast"), F.lit(False)).cast("int")))}
    per_station = airings.groupBy("window_start", F.col("station_id").alias("subject")).agg(
        *[F.nullif(n, F.lit(0)).cast("double").alias(name) for name, n in counts.items()],
        *[mean.alias(name) for name, mean in means.items()])
    stations = per_station.unpivot(["window_start", "subject"], [*counts, *means], "metric", "value")
    themes = (airings.select("window_start", F.explode(C.distinct_themes("themes")).alias("subject"))
              .groupBy("window_start", "subject").agg(F.count("*").cast("double").alias("value")))
    return (stations.unionByName(themes.withColumn("metric", F.lit("theme"))).where("value is not null and subject is not null")
            .select("window_start", "metric", "subject", "value"))


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics at ``path``, each window as the last micro-batch that touched it left it."""
    stored = spark.read.parquet(path)
    last = stored.groupBy("snapshot_date", "window_start").agg(F.max("batch").alias("batch"))
    return (stored.join(last, ["snapshot_date", "window_start", "batch"]).select("window_start", "metric", "subject", "value")
            .distinct())
