"""Operational reports on the collector and the topic: counters, gaps, lateness, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.functions import columns as C
from ondine.operators.airings import instant, latest_instant
from ondine.operators.sequences import with_next


# ------------------------------------------------------------------------- collector

def station_counts(observations: DataFrame) -> DataFrame:
    """Observations per station plus a total row (station null)."""
    return observations.rollup("station_id").agg(F.count("*").alias("documents"))


def theme_coverage(observations: DataFrame) -> DataFrame:
    """Documents, documents with themes, theme associations and distinct themes.

    One pass over one exploded row per theme (or one row for a document without).
    """
    rows = observations.select(F.posexplode_outer("themes").alias("_pos", "_t"))
    return rows.agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("documents"),
        F.count_if(F.col("_pos") == 0).alias("with_themes"),
        F.count_if(F.col("_pos").isNotNull()).alias("associations"),
        F.count_distinct("_t").alias("distinct_themes"))


def collection_cycle_report(triaged: DataFrame, observations: DataFrame) -> DataFrame:
    """Per poll cycle: stations polled, stations with documents, documents, requests
    (HTTP 200 responses) and the running total of requests."""
    polled = triaged.groupBy("cycle_id").agg(
        F.count("*").alias("stations_polled"),
        F.count_if("counted_request").alias("requests"))
    produced = (observations.groupBy("cycle_id", "station_id", "snapshot_time")
                .agg(F.count("*").alias("_n"))
                .groupBy("cycle_id").agg(F.count_distinct("station_id").alias("stations_with_docs"),
                                         F.sum("_n").alias("documents")))
    rep = (polled.join(produced, "cycle_id", "left")
           .withColumns({"stations_with_docs": F.coalesce("stations_with_docs", F.lit(0)),
                         "documents": F.coalesce("documents", F.lit(0)).cast("bigint")}))
    # One row per cycle (a few hundred a day): a global running sum is cheap here.
    running = Window.orderBy("cycle_id").rowsBetween(Window.unboundedPreceding, 0)
    return rep.withColumn("running_requests", F.sum("requests").over(running)).select(
        "cycle_id", "stations_polled", "stations_with_docs", "documents", "requests",
        "running_requests")


def offline_stations(triaged: DataFrame, stations: DataFrame, as_of=None,
                     window_s: int = 3600) -> DataFrame:
    """Roster stations without a usable response in ``(as_of - window, as_of]``."""
    if as_of is None:
        as_of = latest_instant(triaged, "polled_at")
    t = instant(as_of)
    ok = triaged.filter(F.col("status") == "ok")
    recent = (F.col("polled_at") > t - F.expr(f"INTERVAL {int(window_s)} SECONDS")) & (
        F.col("polled_at") <= t)
    per = ok.groupBy("station_id").agg(F.count("*").alias("ok_responses"),
                                       F.max("polled_at").alias("last_ok"),
                                       F.count_if(recent).alias("_recent"))
    roster = stations.select("station_id").dropDuplicates()
    return (roster.join(per, "station_id", "left").select(
        "station_id", F.coalesce("ok_responses", F.lit(0)).cast("bigint").alias("ok_responses"),
        "last_ok", (F.coalesce("_recent", F.lit(0)) == 0).alias("offline")))


def coverage_gaps(triaged: DataFrame, threshold_s: float = 600) -> DataFrame:
    """Consecutive usable responses of a station more than ``threshold_s`` apart."""
    ok = triaged.filter(F.col("status") == "ok").select("station_id", "polled_at")
    nxt = with_next(ok, ["station_id"], [F.col("polled_at")], F.struct("polled_at"),
                    F.to_date("polled_at"), ["polled_at"])
    gap = (F.unix_micros("next_polled_at") - F.unix_micros("polled_at")) / 1e6
    return (nxt.withColumn("gap_s", gap).filter(F.col("gap_s") > threshold_s)
            .select("station_id", F.col("polled_at").alias("gap_start"),
                    F.col("next_polled_at").alias("gap_end"), "gap_s"))


def activity_anomalies(responses: DataFrame, observations: DataFrame,
                       z_min: float = 3.0) -> DataFrame:
    """Station hours whose document count is ``z_min`` standard deviations or more away
    from the station's own hourly mean (population deviation over hours it was polled)."""
    hours = (responses.select("station_id", F.date_trunc("hour", "polled_at").alias("hour_start"))
             .distinct())
    docs = (observations.groupBy("station_id",
                                 F.date_trunc("hour", "snapshot_time").alias("hour_start"))
            .agg(F.count("*").alias("documents")))
    h = (hours.join(docs, ["station_id", "hour_start"], "left")
         .withColumn("documents", F.coalesce("documents", F.lit(0)).cast("bigint")))
    stats = h.groupBy("station_id").agg(F.avg("documents").alias("mean"),
                                        F.stddev_pop("documents").alias("std"))
    return (h.join(stats, "station_id")
            .withColumn("z", (F.col("documents") - F.col("mean")) / F.col("std"))
            .filter((F.col("std") > 0) & (F.abs("z") >= z_min))
            .select("station_id", "hour_start", "documents", "mean", "std", "z"))


# ----------------------------------------------------------------------------- topic

def rejects_report(decoded: DataFrame) -> DataFrame:
    """Rejected records per partition and reason, with their offset range."""
    return (decoded.filter(F.col("reason").isNotNull()).groupBy("partition", "reason")
            .agg(F.count("*").alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def topic_duplicates(messages: DataFrame) -> DataFrame:
    """Per partition: rows, distinct offsets, exact repeats, and values re-sent later.

    A value re-sent k times at new offsets adds k, so the re-sent count is the number
    of offsets with a value minus the number of distinct values: two aggregates, no
    window over possibly large groups of equal values.
    """
    rows = messages.groupBy("partition").agg(F.count("*").alias("rows"))
    offsets = messages.dropDuplicates(["partition", "offset"])
    per_value = (offsets.filter(F.col("value").isNotNull()).groupBy("partition", "value")
                 .agg(F.count("*").alias("_n")))
    resent = per_value.groupBy("partition").agg((F.sum("_n") - F.count("*")).alias("resent"))
    n_off = offsets.groupBy("partition").agg(F.count("*").alias("offsets"))
    return (rows.join(n_off, "partition").join(resent, "partition", "left")
            .select("partition", "rows", "offsets",
                    (F.col("rows") - F.col("offsets")).alias("repeated_rows"),
                    F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent")))


def payload_audit(records: DataFrame) -> DataFrame:
    """Records, invalid JSON, bytes and field counts per content type of the payload.

    With a ``partition`` and ``offset``, copies of a record count once.
    """
    v = records.filter(F.col("value").isNotNull()).withColumn(
        "_keys", F.when(C.is_one_json_value("value"), F.json_object_keys("value")))
    ct = F.when(F.expr("schema_of_variant(try_variant_get(try_parse_json(value), "
                       "'$.content_type'))") == "STRING",
                F.expr("try_variant_get(try_parse_json(value), '$.content_type', 'string')"))
    v = v.withColumn("content_type",
                     F.when(F.col("_keys").isNull(), F.lit("invalid")).otherwise(ct))
    place = [c for c in ("partition", "offset") if c in records.columns]
    v = v.select(*place, "content_type", F.octet_length("value").alias("_bytes"), F.array_size("_keys").alias("_fields"))
    return (v.dropDuplicates(place) if place else v).groupBy("content_type").agg(
        F.count("*").alias("records"), F.sum("_bytes").alias("total_bytes"),
        F.max("_bytes").cast("bigint").alias("max_bytes"), F.avg("_fields").alias("avg_fields"))


def late_records(docs: DataFrame, limit_s: float = 600) -> DataFrame:
    """Arrival delay of accepted records (broker time minus snapshot time) per station/day."""
    delay = (F.unix_micros("timestamp") - F.unix_micros("snapshot_ts")) / 1e6
    return (docs.withColumn("_d", delay).groupBy("station_id", "snapshot_date")
            .agg(F.count("*").alias("records"), F.count_if(F.col("_d") > limit_s).alias("late"),
                 F.max("_d").alias("max_delay_s")))


def snapshot_loss(docs: DataFrame) -> DataFrame:
    """Observations against surviving snapshots (one per station and poll), per day."""
    agg = docs.groupBy("station_id", "snapshot_date").agg(
        F.count_distinct(F.struct("snapshot_time", "step_id", "broadcast_start"))
        .alias("observations"),
        F.count_distinct("doc_id").alias("snapshots"))
    return agg.withColumns({
        "lost": F.col("observations") - F.col("snapshots"),
    }).withColumn("loss_rate", F.col("lost") / F.col("observations"))


def unknown_stations(responses: DataFrame, records: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids seen in responses or topic keys that the roster does not know."""
    roster = C.broadcast_if_small(stations.select("station_id").dropDuplicates())
    r = (responses.select("station_id", F.col("polled_at").alias("_t"),
                          F.lit(1).alias("_r"), F.lit(0).alias("_m")))
    m = (records.filter(F.col("key").isNotNull())
         .select(F.col("key").alias("station_id"), F.col("timestamp").alias("_t"),
                 F.lit(0).alias("_r"), F.lit(1).alias("_m")))
    both = r.unionByName(m).join(roster, "station_id", "left_anti")
    return both.groupBy("station_id").agg(
        F.sum("_r").cast("bigint").alias("responses"), F.sum("_m").cast("bigint").alias("messages"),
        F.min("_t").alias("first_seen"), F.max("_t").alias("last_seen"))


def new_podcast_episodes(docs: DataFrame) -> DataFrame:
    """Each podcast episode at its first sighting (least snapshot, partition, offset)."""
    d = docs.filter(F.col("podcast_episode.id").isNotNull())
    first = F.min_by(F.struct(
        "station_id", "step_id", F.col("snapshot_ts").alias("first_seen"),
        F.col("podcast_episode.duration").alias("duration"),
        F.timestamp_seconds(F.col("podcast_episode.created")).alias("created_at"),
        F.col("podcast_episode.audio_url").alias("audio_url")),
        F.struct("snapshot_ts", "partition", "offset"))
    return (d.groupBy(F.col("podcast_episode.id").alias("episode_id")).agg(first.alias("_f"))
            .select("episode_id", "_f.*"))


def arrival_ticks(docs: DataFrame, tick_s: int = 60) -> DataFrame:
    """Greatest snapshot time per arrival tick, ``tick_s`` seconds of broker time."""
    return docs.groupBy(F.floor(F.unix_seconds("timestamp") / tick_s).alias("_tick")).agg(
        F.max("snapshot_ts").alias("_tmax"))


def with_lateness(docs: DataFrame, delay_s: int = 600, tick_s: int = 60,
                  earlier: DataFrame | None = None) -> DataFrame:
    """Flag records that arrive more than ``delay_s`` behind the stream's event time.

    The stream's event time is replayed the way a streaming watermark advances: records
    are grouped into arrival ticks of ``tick_s`` seconds of broker time (micro-batches);
    the watermark of a tick is the greatest snapshot time seen in earlier ticks minus
    ``delay_s``. A record whose snapshot time is below its tick's watermark is
    dropped. The running maximum runs over one row per tick, not per record. ``earlier`` are
    ticks of records before these, if there were any.
    """
    d = docs.withColumn("_tick", F.floor(F.unix_seconds("timestamp") / tick_s))
    ticks = arrival_ticks(docs, tick_s)
    if earlier is not None:
        # Of the ticks before these records', only the greatest time matters.
        start = ticks.agg(F.min("_tick")).first()[0]
        ticks = (ticks.unionByName(earlier).groupBy(F.greatest("_tick", F.lit((start or 0) - 1)).alias("_tick"))
                 .agg(F.max("_tmax").alias("_tmax")))
    w = Window.orderBy("_tick").rowsBetween(Window.unboundedPreceding, -1)
    ticks = ticks.withColumn(
        "watermark", F.max("_tmax").over(w) - F.expr(f"INTERVAL {int(delay_s)} SECONDS"))
    d = d.join(ticks.select("_tick", "watermark"), "_tick")
    return d.withColumn("dropped", F.coalesce(F.col("snapshot_ts") < F.col("watermark"),
                                              F.lit(False))).drop("_tick")


def lateness_summary(flagged: DataFrame) -> DataFrame:
    """Kept and dropped records per partition from :func:`with_lateness`."""
    return flagged.groupBy("partition").agg(
        F.count_if(~F.col("dropped")).alias("kept"), F.count_if("dropped").alias("dropped"))


# ------------------------------------------------------------------ cost of polling

#: Cycles numbered together in one task.
CYCLES_PER_BLOCK = 10_000


def numbered_cycles(responses: DataFrame) -> DataFrame:
    """Distinct ``cycle_id`` with its ``number`` from 0 in ascending order.

    Cycles are numbered within blocks of ids; only the blocks' sizes are summed in one task.
    """
    cycles = responses.select("cycle_id").where("cycle_id is not null").distinct().withColumn(
        "block", F.floor(F.col("cycle_id") / CYCLES_PER_BLOCK))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = cycles.groupBy("block").agg(F.count("*").alias("size")).select(
        "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("block").orderBy("cycle_id"))
    return cycles.withColumn("within", within).join(starts, "block").select(
        "cycle_id", (F.col("start") + F.col("within") - 1).alias("number"))


def polling_budget(responses: DataFrame, observations: DataFrame, every=(1, 2, 3, 6, 12, 24),
                   quota: int = 1000) -> DataFrame:
    """What polling only every m-th cycle would cost and miss, one row per m in ``every``.

    ``responses`` has one row per poll. An airing is missed when no kept poll reports it.
    """
    cycles = numbered_cycles(responses)
    kept = {m: F.col("number") % m == 0 for m in every}

    def per_interval(totals: DataFrame, *names: str) -> DataFrame:
        return totals.select(F.inline(F.array(*[F.struct(
            F.lit(m).alias("every"), *[F.coalesce(F.col(f"{name}_{m}"), F.lit(0)).cast("long").alias(name) for name in names])
            for m in every])))

    days = (responses.where("http_status = 200").join(cycles, "cycle_id").groupBy(F.to_date("polled_at").alias("day"))
            .agg(*[F.count_if(keep).alias(f"n_{m}") for m, keep in kept.items()]))
    requests = per_interval(days.agg(*[F.sum(f"n_{m}").alias(f"requests_{m}") for m in every],
                                     *[F.max(f"n_{m}").alias(f"max_daily_requests_{m}") for m in every]),
                            "requests", "max_daily_requests")
    real_id = F.col("step_id").isNotNull() & (F.col("step_id") != "")
    seen = (observations.select("station_id", "cycle_id", F.when(real_id, F.col("step_id")).alias("step"),
                                F.when(~real_id, F.col("broadcast_start")).alias("start"))
            .where("step is not null or start is not null").join(cycles, "cycle_id")
            .groupBy("station_id", "step", "start").agg(*[F.bool_or(keep).alias(f"seen_{m}") for m, keep in kept.items()]))
    found = per_interval(seen.agg(*[F.count_if(f"seen_{m}").alias(f"airings_{m}") for m in every],
                                  *[F.count_if(~F.col(f"seen_{m}")).alias(f"lost_airings_{m}") for m in every]),
                         "airings", "lost_airings")
    return requests.join(found, "every").select(
        "every", "requests", "max_daily_requests", (F.col("max_daily_requests") <= quota).alias("within_quota"),
        "airings", "lost_airings")
