"""Streaming jobs equal their batch counterparts across restarts; writers are idempotent."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ondine.operators import collect as CO
from ondine.operators import index as I
from ondine.plans import collector, topic
from ondine.sources import sinks
from ondine.sources import tables as T
from ondine.streaming import jobs as J
from tests.compare import spark_rows


def _land(src: str, dest: str, parts: int, order_by: str) -> list[str]:
    """Split one table into ``parts`` files (sorted by ``order_by``), staged as hidden
    files that the file source does not list yet; returns their final paths."""
    table = pq.read_table(src).sort_by(order_by)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(chunk, _staged(path))
    return paths


def _staged(path: str) -> str:
    folder, name = os.path.split(path)
    return os.path.join(folder, "." + name + ".tmp")


def _publish(paths: list[str]) -> None:
    """Land staged files (an atomic rename, as a landing process would do)."""
    for p in paths:
        os.replace(_staged(p), p)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_index_stream_with_restart_equals_batch(spark, small_dir, scratch):
    landing = os.path.join(scratch, "topic")
    os.makedirs(landing)
    files = _land(os.path.join(small_dir, "messages.parquet"), landing, 4, "offset")
    index, rejects, ckpt = (os.path.join(scratch, x) for x in ("index", "rejects", "ckpt"))
    J.seed_index(T.read_history(spark, small_dir), index)
    _publish(files[:2])
    J.index_stream(spark, landing, index, rejects, ckpt, max_files_per_trigger=1).awaitTermination()
    assert T.read_index(spark, index).count() < topic.index_snapshots(spark, small_dir).count()
    _publish(files[2:])   # new files land while the job is stopped; it resumes after them
    J.index_stream(spark, landing, index, rejects, ckpt, max_files_per_trigger=1).awaitTermination()
    got = T.read_index(spark, index)
    want = topic.index_snapshots(spark, small_dir)
    cols = ["doc_id", "snapshot_date", "station_id", "snapshot_time", "content_type",
            "station_brand", "theme_count", "is_currently_live"]
    assert spark_rows(got, cols) == spark_rows(want, cols)
    batch_rejects = I.rejects(I.distinct_records(T.read_messages(spark, small_dir)))
    assert spark.read.parquet(rejects).count() == batch_rejects.count()


def test_collect_stream_counts_a_twice_landed_file_once(spark, small_dir, scratch):
    landing = os.path.join(scratch, "responses")
    os.makedirs(landing)
    files = _land(os.path.join(small_dir, "responses.parquet"), landing, 3, "polled_at")
    _publish(files)
    # The first file lands a second time under another name.
    pq.write_table(pq.read_table(files[0]), os.path.join(landing, "part-again.parquet"))
    out, triage, ckpt = (os.path.join(scratch, x) for x in ("obs", "triage", "ckpt"))
    stations = T.read_stations(spark, small_dir)
    J.collect_stream(spark, landing, stations, out, triage, ckpt,
                     max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    want = collector.collect_observations(spark, small_dir)
    cols = ["station_id", "snapshot_time", "step_pos", "step_id", "content_type", "themes",
            "has_podcast", "is_current"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_station_activity_stream_equals_batch(spark, small_dir, scratch):
    landing = os.path.join(scratch, "topic")
    os.makedirs(landing)
    _publish(_land(os.path.join(small_dir, "messages.parquet"), landing, 3, "offset"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    records = J.read_topic_stream(spark, landing, max_files_per_trigger=1)
    J.station_activity_stream(records, out, ckpt).awaitTermination()
    from pyspark.sql import functions as F
    from ondine.operators import airings as A
    docs = A.with_airing_key(I.documents(T.read_messages(spark, small_dir)), keep_all=True)
    want = (docs.groupBy(F.window("event_time", "5 minutes"), "station_id")
            .agg(F.count("*").alias("observations"),
                 F.count_distinct(F.struct("step_id", "start_key")).alias("airings"))
            .select(F.col("window.start").alias("window_start"), "station_id",
                    "observations", "airings"))
    cols = ["window_start", "station_id", "observations", "airings"]
    assert spark_rows(spark.read.parquet(out), cols) == spark_rows(want, cols)


def test_write_index_twice_is_unchanged_and_untouched_days_stay(spark, small_dir, scratch):
    index, rejects = os.path.join(scratch, "index"), os.path.join(scratch, "rejects")
    J.seed_index(T.read_history(spark, small_dir), index)
    topic.write_index(spark, small_dir, index, rejects)
    first = spark_rows(T.read_index(spark, index), ["doc_id", "content_type", "snapshot_time"])
    topic.write_index(spark, small_dir, index, rejects)
    again = spark_rows(T.read_index(spark, index), ["doc_id", "content_type", "snapshot_time"])
    assert first == again
    want = spark_rows(topic.index_snapshots(spark, small_dir),
                      ["doc_id", "content_type", "snapshot_time"])
    assert first == want


def test_write_observations_rerun_adds_nothing(spark, small_dir, scratch):
    out, triage = os.path.join(scratch, "obs"), os.path.join(scratch, "triage")
    added = collector.write_observations(spark, small_dir, out, triage)
    assert added == collector.collect_observations(spark, small_dir).count()
    assert collector.write_observations(spark, small_dir, out, triage) == 0
    statuses = {r[0] for r in spark.read.parquet(triage).select("status").distinct().collect()}
    assert "ok" not in statuses and statuses


def test_expired_days_are_named_and_left_alone(spark, small_dir, scratch):
    index = os.path.join(scratch, "index")
    J.seed_index(T.read_history(spark, small_dir), index)
    days = sorted(r[0] for r in spark.read.parquet(index).select("snapshot_date").distinct().collect())
    expired = sinks.expired_days(spark, index, as_of=days[-1], days=1)
    assert expired == [f"{index}/snapshot_date={day}" for day in days[:-1]]
    assert all(os.path.isdir(folder) for folder in expired)
    assert sinks.expired_days(spark, index, as_of=str(days[0])) == []


def test_station_sample_file_keeps_accents(spark, small_dir, scratch):
    path = os.path.join(scratch, "sample")
    collector.write_station_sample(spark, small_dir, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    assert "\\u00" not in text
    assert len(text.strip().splitlines()) == collector.export_station_sample(spark, small_dir).count()


def test_triage_of_streamed_batch_matches(spark, small_dir):
    t = CO.triage_responses(T.read_responses(spark, small_dir))
    assert t.count() == T.read_responses(spark, small_dir).dropDuplicates(
        ["station_id", "polled_at"]).count()


def test_hourly_metrics_stream_counts_distinct_on_air_airings(spark, small_dir, scratch):
    from pyspark.sql import functions as F
    from ondine.operators import airings as A
    landing = os.path.join(scratch, "topic")
    os.makedirs(landing)
    _publish(_land(os.path.join(small_dir, "messages.parquet"), landing, 2, "offset"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    J.metrics_stream(J.read_topic_stream(spark, landing, max_files_per_trigger=1),
                     "broadcast_metrics", out, ckpt).awaitTermination()
    docs = A.with_airing_key(I.documents(T.read_messages(spark, small_dir))).filter("is_current")
    want = (docs.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "station_id")
            .agg(F.count_distinct(F.struct("step_id", "start_key")).alias("airings")))
    cols = ["window_start", "station_id", "airings"]
    assert spark_rows(spark.read.parquet(out), cols) == spark_rows(want, cols)


@pytest.fixture(scope="module")
def landed_topic(small_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(folder, "topic")
    os.makedirs(landing)
    _publish(_land(os.path.join(small_dir, "messages.parquet"), landing, 3, "offset"))
    return landing


def _docs(spark, small_dir):
    from ondine.operators import airings as A
    from pyspark.sql import functions as F
    d = A.with_airing_key(I.documents(T.read_messages(spark, small_dir)))
    return d.withColumn("airing", F.to_json(F.struct("station_id", "step_id", "start_key")))


def _run_stream(job, spark, landing, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    job(J.read_topic_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def test_live_themes_stream_equals_batch(spark, small_dir, landed_topic, scratch):
    from pyspark.sql import functions as F
    got = _run_stream(J.live_themes_stream, spark, landed_topic, scratch)
    d = _docs(spark, small_dir).filter("is_current")
    want = (d.select(F.window("event_time", "5 minutes").start.alias("window_start"), "airing",
                     F.explode(F.array_distinct("themes")).alias("theme"))
            .groupBy("window_start", "theme").agg(F.count_distinct("airing").alias("airings")))
    cols = ["window_start", "theme", "airings"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_music_talk_stream_equals_batch(spark, small_dir, landed_topic, scratch):
    from pyspark.sql import functions as F
    got = _run_stream(J.music_talk_stream, spark, landed_topic, scratch)
    d = _docs(spark, small_dir).filter("is_current")

    def n(t):
        return F.count_distinct(F.when(F.col("content_type") == t, F.col("airing")))
    want = (d.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "station_id")
            .agg(n("music").alias("music"), n("show").alias("talk"), n("blank").alias("blank")))
    cols = ["window_start", "station_id", "music", "talk", "blank"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_theme_pairs_stream_equals_batch(spark, small_dir, landed_topic, scratch):
    from pyspark.sql import functions as F
    from ondine.functions import columns as C
    got = _run_stream(J.theme_pairs_stream, spark, landed_topic, scratch)
    d = _docs(spark, small_dir).filter("is_current")
    want = (d.select(F.window("event_time", "1 hour").start.alias("window_start"), "airing",
                     F.explode(C.theme_pairs("themes")).alias("p"))
            .groupBy("window_start", F.col("p.theme_a").alias("theme_a"),
                     F.col("p.theme_b").alias("theme_b"))
            .agg(F.count_distinct("airing").alias("airings")))
    cols = ["window_start", "theme_a", "theme_b", "airings"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_now_playing_stream_keeps_latest_on_air_record(spark, small_dir, landed_topic, scratch):
    from pyspark.sql import functions as F
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    J.now_playing_stream(J.read_topic_stream(spark, landed_topic, max_files_per_trigger=1),
                         out, ckpt, {"availableNow": True}).awaitTermination()
    d = _docs(spark, small_dir).filter("is_current")
    want = d.groupBy("station_id").agg(
        F.max_by(F.struct("step_id", "snapshot_time"), F.struct("snapshot_ts", "offset")).alias("l")
    ).select("station_id", "l.*")
    cols = ["station_id", "step_id", "snapshot_time"]
    assert spark_rows(spark.read.parquet(out), cols) == spark_rows(want, cols)


def test_dedup_stream_emits_each_airing_once_at_least_offset(spark, small_dir, landed_topic, scratch):
    from pyspark.sql import functions as F
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    J.dedup_airings_stream(J.read_topic_stream(spark, landed_topic, max_files_per_trigger=1),
                           out, ckpt).awaitTermination()
    d = _docs(spark, small_dir)
    want = d.groupBy("station_id", "step_id", "start_key").agg(
        F.min_by(F.struct("broadcast_start", "content_type", "offset"), "offset").alias("f")
    ).select("station_id", "step_id", "f.*")
    cols = ["station_id", "step_id", "broadcast_start", "content_type", "offset"]
    assert spark_rows(spark.read.parquet(out), cols) == spark_rows(want, cols)


def test_cycle_report_stream_equals_batch(spark, small_dir, scratch):
    landing = os.path.join(scratch, "responses")
    os.makedirs(landing)
    files = _land(os.path.join(small_dir, "responses.parquet"), landing, 3, "polled_at")
    _publish(files)
    pq.write_table(pq.read_table(files[1]), os.path.join(landing, "part-again.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    J.cycle_report_stream(J.read_response_stream(spark, landing, max_files_per_trigger=1),
                          out, ckpt).awaitTermination()
    want = collector.collection_cycle_report(spark, small_dir)
    cols = ["cycle_id", "stations_polled", "stations_with_docs", "documents", "requests"]
    assert spark_rows(spark.read.parquet(out), cols) == spark_rows(want, cols)


def test_publish_stream_resumes_without_republishing(spark, small_dir, scratch):
    landing = os.path.join(scratch, "responses")
    os.makedirs(landing)
    files = _land(os.path.join(small_dir, "responses.parquet"), landing, 3, "polled_at")
    out, ckpt = os.path.join(scratch, "topic"), os.path.join(scratch, "ckpt")
    stations = T.read_stations(spark, small_dir)
    _publish(files[:1])
    J.publish_stream(spark, landing, stations, ckpt, folder=out).awaitTermination()
    first = spark.read.parquet(out).count()
    _publish(files[1:])   # the publisher was stopped; two more files land
    J.publish_stream(spark, landing, stations, ckpt, folder=out).awaitTermination()
    got = spark.read.parquet(out)
    want = collector.publish_messages(spark, small_dir)
    assert 0 < first < got.count() == want.count()
    cols = ["key", "snapshot_time", "step_pos"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_rebuild_days_leaves_other_days_byte_for_byte(spark, small_dir, scratch):
    index = os.path.join(scratch, "index")
    J.seed_index(T.read_history(spark, small_dir), index)
    days = sorted(r[0] for r in spark.read.parquet(index).select("snapshot_date").distinct().collect())

    def snapshot(day):
        folder = os.path.join(index, f"snapshot_date={day}")
        return {f: open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder))}
    untouched = {d: snapshot(d) for d in days[:-1]}
    rebuilt = topic.rebuild_days(spark, small_dir, index, days=[days[-1]])
    assert rebuilt == [days[-1]]
    for d, files in untouched.items():
        assert snapshot(d) == files
    got = spark.read.parquet(index)
    want = topic.reindex_days(spark, small_dir, days=[days[-1]])
    cols = ["doc_id", "snapshot_date", "station_id", "snapshot_time", "content_type", "station_brand"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_reports_run_from_materialised_airings(spark, small_dir, scratch):
    from ondine.operators import airing_stats as S
    from ondine.plans import airings
    path = os.path.join(scratch, "airings")
    airings.write_airings(spark, small_dir, path)
    stored = spark.read.parquet(path)
    cols = ["station_id", "music", "talk", "blank", "music_s", "talk_s", "blank_s"]
    assert spark_rows(S.music_talk_ratio(stored), cols) == \
        spark_rows(airings.music_talk_ratio(spark, small_dir), cols)


def test_writers_keep_rows_with_null_keys_and_days_once(spark, scratch):
    rows = spark.createDataFrame([("a", 1, None), (None, 2, None), ("b", 3, "2021-05-04")],
                                 "name string, value int, day string")
    appended, merged = os.path.join(scratch, "appended"), os.path.join(scratch, "merged")
    for _ in range(2):
        sinks.append_new(rows, appended, ["name"], "day")
        sinks.upsert_by_key(rows, merged, ["name"], "day")
    sinks.upsert_by_key(rows.filter("name = 'a'"), merged, ["name"], "day")
    for path in (appended, merged):
        assert sorted(r.value for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_text_behind_a_json_object_is_rejected(spark):
    from ondine.operators import collect, monitoring
    from ondine.operators import index as I
    texts = ['{"station_id": "a", "snapshot_time": "2021-05-04T10:00:00+00:00"}']
    # Made up: broken on purpose.
    texts += [texts[0] + junk for junk in (" junk", texts[0], "] junk", "} junk", ', "a": 1', ', {}] junk', '}, "b": {}')]
    records = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r.reason for r in I.with_decoded(records).collect()] == [None] + ["invalid_json"] * 7
    audit = {r.content_type: r.records for r in monitoring.payload_audit(records).collect()}
    assert audit["invalid"] == 7
    body = '{"data": {"grid": [{"id": "x"}]}}'
    responses = spark.createDataFrame([(200, body), (200, body + " junk"), (200, body + "] junk")],
                                      "http_status int, body string")
    assert [r.status for r in collect.with_triage(responses).collect()] == ["ok", "no_data", "no_data"]
