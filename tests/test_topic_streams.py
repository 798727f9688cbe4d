"""Streams over a topic that lands in pieces; the records are made up for each case."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ondine import schemas
from ondine.operators import monitoring as MO
from ondine.plans import streams, topic
from ondine.plans.application import COLLECTED_INDEX_SQL, collect_to_index, index_responses
from ondine.plans.streams import REALTIME_METRICS_SQL
from ondine.sources import sinks
from ondine.sources import tables as T
from ondine.streaming import jobs as J
from tests.compare import duck, duck_rows, spark_rows

NOON = datetime(2022, 3, 1, 12, tzinfo=timezone.utc)


def record(offset: int, at: datetime, station: str = "a", arrived: datetime | None = None, partition: int = 0, **fields) -> tuple:
    document = {"station_id": station, "snapshot_time": at.isoformat(), "content_type": "show", "is_current": True} | fields
    return station, json.dumps(document), partition, offset, arrived or at


@pytest.fixture()
def land(spark, tmp_path):
    """Land records as one more file of a topic folder; ``land.folder`` is its path."""
    def land(*records: tuple) -> None:
        # Written elsewhere first: a stream must not see a file before it is whole.
        part = tmp_path / f"part-{len(os.listdir(land.folder))}"
        spark.createDataFrame(list(records), schemas.MESSAGES).coalesce(1).write.parquet(str(part))
        os.replace(next(part.glob("part-*.parquet")), os.path.join(land.folder, f"{part.name}.parquet"))
    land.folder = str(tmp_path / "topic")
    os.makedirs(land.folder)
    return land


def run(job, spark, land, tmp_path, **options) -> str:
    out = str(tmp_path / "out")
    job(J.read_topic_stream(spark, land.folder, max_files_per_trigger=1), out, str(tmp_path / "progress"), **options).awaitTermination()
    return out


def test_airing_is_emitted_once_when_its_start_moves_to_another_day(spark, land, tmp_path):
    late, early = NOON.replace(hour=23, minute=59), NOON + timedelta(hours=12, minutes=1)
    land(record(1, late, step_id="x", broadcast_start=None), record(2, late, step_id="x", broadcast_start=late.isoformat()))
    land(record(3, early, step_id="x", broadcast_start=early.isoformat()), record(4, early, step_id="", broadcast_start=early.isoformat()))
    out = run(J.dedup_airings_stream, spark, land, tmp_path)
    land(record(5, early + timedelta(days=2), step_id="x", broadcast_start=late.isoformat()), record(6, early, "b", step_id="x"))
    run(J.dedup_airings_stream, spark, land, tmp_path)  # restarted
    found = {(r.station_id, r.step_id, r.offset, r.broadcast_start) for r in spark.read.parquet(out).collect()}
    assert found == {("a", "x", 1, None), ("a", None, 4, early.isoformat()), ("b", "x", 6, None)}
    assert spark.read.parquet(out).count() == 3


def test_airings_of_two_stations_with_the_same_start_count_apart(spark, land, tmp_path):
    same = {"step_id": "", "broadcast_start": NOON.isoformat(), "themes": ["x", "y"]}
    land(record(1, NOON, "a", **same), record(2, NOON, "b", **same))
    land(record(3, NOON, "b", **same))
    assert [r.airings for r in spark.read.parquet(run(J.live_themes_stream, spark, land, tmp_path)).collect()] == [2, 2]
    (tmp_path / "pairs").mkdir()
    assert [r.airings for r in spark.read.parquet(run(J.theme_pairs_stream, spark, land, tmp_path / "pairs")).collect()] == [2]


def test_late_records_are_dropped_and_counted_whatever_the_landings(spark, land, tmp_path):
    def minutes(n: float) -> datetime:
        return NOON + timedelta(minutes=n)
    rows = [record(1, minutes(0)), record(2, minutes(20)), record(3, minutes(9), arrived=minutes(20.5)),
            record(4, minutes(9), arrived=minutes(21.2)), record(5, minutes(10), arrived=minutes(21.3)),
            record(6, minutes(40), arrived=minutes(22)), record(7, minutes(29), arrived=minutes(23)),
            record(8, minutes(30), arrived=minutes(24))]
    land(*rows[:2])
    out = run(J.lateness_stream, spark, land, tmp_path)
    land(*rows[2:4])
    land(*rows[4:7])
    run(J.lateness_stream, spark, land, tmp_path)  # restarted
    land(*rows[7:], rows[0])
    run(J.lateness_stream, spark, land, tmp_path)
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [1, 2, 3, 5, 6, 8]
    assert sorted(r.offset for r in spark.read.parquet(f"{out}_dropped").collect()) == [4, 7]


def test_lateness_stream_equals_batch(spark, small_dir):
    columns = ["partition", "offset", "dropped"]
    found = spark_rows(streams.stream_with_lateness(spark, small_dir), columns)
    assert found == spark_rows(topic.with_lateness(spark, small_dir), columns)
    assert sum(row[2] or 0 for row in found) > 0


def test_index_batches_append_print_and_are_merged_in_time(spark, land, tmp_path, monkeypatch):
    index, printed, progress = str(tmp_path / "index"), tmp_path / "printed", str(tmp_path / "progress")
    printed.mkdir()
    folder = str(printed)

    def show(line: str) -> None:  # runs in the tasks
        import uuid
        with open(f"{folder}/{uuid.uuid4().hex}", "w", encoding="utf-8") as file:
            file.write(line)

    def files() -> set[Path]:
        return set(Path(index).rglob("*.parquet"))

    def index_new() -> None:
        J.index_stream(spark, land.folder, index, str(tmp_path / "rejects"), progress, echo=show,
                       max_files_per_trigger=1).awaitTermination()

    J.seed_index(T.read_history(spark, str(os.environ["TEST_DATA_DIR"]) + "/sf0.01").limit(50), index)
    land(record(1, NOON, step_id="one"), record(2, NOON, step_id="two"), record(3, NOON, "b"))
    before = files()
    index_new()
    assert before < files()  # nothing was rewritten
    assert len(list(printed.iterdir())) == 3 and {json.loads(f.read_text())["station_id"] for f in printed.iterdir()} == {"a", "b"}
    land(record(1, NOON, step_id="one"), record(4, NOON, "b", step_id="late", content_type="%{x}"))
    index_new()

    def state() -> dict:
        return {r.doc_id: (r.step_id, r.content_type) for r in T.read_index(spark, index).collect()}
    found = state()
    assert len(found) == 52 and found[f"a_{NOON.isoformat()}"] == ("two", "show") and found[f"b_{NOON.isoformat()}"] == ("late", None)
    other_days = {f for f in files() if "2022-03-01" not in str(f)}
    merged = sinks.compact_days(T.read_versions(spark, index).where("snapshot_date = '2022-03-01'"), index, ["doc_id"], most_files=1)
    assert [str(day) for day in merged] == ["2022-03-01"] and state() == found and other_days < files()
    assert T.read_versions(spark, index).count() == 52


def test_writers_leave_no_copies_behind(spark, tmp_path):
    from ondine.session import checkpoint_root
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {p for p in root.rglob("*.parquet")}
    rows = spark.createDataFrame([("a", 1, "2021-05-04")], "name string, value int, day string")
    for _ in range(2):
        sinks.upsert_by_key(rows, str(tmp_path / "merged"), ["name"], "day")
        sinks.append_new(rows, str(tmp_path / "appended"), ["name"], "day")
    assert {p for p in root.rglob("*.parquet")} == before


def in_pieces(spark, root: str, name: str, order: str, parts: int) -> list[list]:
    rows = spark.read.parquet(f"{root}/{name}.parquet").orderBy(order).collect()
    return [rows[len(rows) * i // parts:len(rows) * (i + 1) // parts] for i in range(parts)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_realtime_metrics_equal_the_reference_in_pieces(spark, request, land, tmp_path, folder):
    root = request.getfixturevalue(folder)
    expected = duck(root, REALTIME_METRICS_SQL)
    first, *others = in_pieces(spark, root, "messages", "offset", 3)
    land(*first)
    out = run(J.realtime_metrics_stream, spark, land, tmp_path)
    for part in [*others, first[:50]]:
        land(*part)
    run(J.realtime_metrics_stream, spark, land, tmp_path)
    columns = ["window_start", "metric", "subject", "value"]
    assert spark_rows(J.read_metrics(spark, out), columns) == duck_rows(expected, columns)


def test_realtime_metrics_follow_an_airing(spark, land, tmp_path):
    show = {"step_id": "x", "is_local_station": True, "has_podcast": False, "themes": ["t", "t", None],
            "broadcast_start": NOON.isoformat(), "broadcast_end": (NOON + timedelta(minutes=30)).isoformat()}
    land(record(1, NOON, **show), record(2, NOON, step_id="y", content_type="music", is_current=False))
    out = run(J.realtime_metrics_stream, spark, land, tmp_path)
    assert {(r.metric, r.subject): r.value for r in J.read_metrics(spark, out).collect()} == {
        ("airings", "a"): 2, ("live", "a"): 1, ("mean_duration_s", "a"): 1800, ("podcast_rate", "a"): 0, ("local_show", "a"): 1,
        ("theme", "t"): 1}
    land(record(3, NOON + timedelta(minutes=4), **show | {"is_current": False, "has_podcast": True, "themes": []}))
    run(J.realtime_metrics_stream, spark, land, tmp_path)
    assert {(r.metric, r.subject): r.value for r in J.read_metrics(spark, out).collect()} == {
        ("airings", "a"): 2, ("mean_duration_s", "a"): 1800, ("podcast_rate", "a"): 1, ("local_show", "a"): 1}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_collected_index_equals_the_reference(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = duck(root, COLLECTED_INDEX_SQL)
    assert spark_rows(collect_to_index(spark, root), expected.column_names) == duck_rows(expected, expected.column_names)


def test_collection_goes_on_after_a_stop(spark, small_dir, tmp_path):
    landing, work, index = tmp_path / "responses", tmp_path / "work", str(tmp_path / "index")
    landing.mkdir()
    J.seed_index(T.read_history(spark, small_dir), index)
    parts = in_pieces(spark, small_dir, "responses", "polled_at", 3)

    def index_landed(number: int, rows: list) -> None:
        staged = tmp_path / f"staged-{number}"
        spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.parquet(str(staged))
        os.replace(next(staged.glob("part-*.parquet")), landing / f"{number}.parquet")
        index_responses(spark, str(landing), T.read_stations(spark, small_dir), index, str(work))

    for number, rows in enumerate([parts[2], parts[0], parts[1] + parts[2][:40]]):  # out of order, some twice
        index_landed(number, rows)
    columns = duck(small_dir, COLLECTED_INDEX_SQL).column_names
    expected = duck_rows(duck(small_dir, COLLECTED_INDEX_SQL), columns)
    assert spark_rows(T.read_index(spark, index), columns) == expected
    index_responses(spark, str(landing), T.read_stations(spark, small_dir), index, str(work))
    assert spark_rows(T.read_index(spark, index), columns) == expected
    failed = spark.read.parquet(str(work / "failed"))
    assert failed.count() == failed.dropDuplicates(["station_id", "polled_at"]).count() > 0


def test_earlier_ticks_carry_the_watermark_on(spark):
    docs = spark.createDataFrame([(NOON, NOON)], "timestamp timestamp, snapshot_ts timestamp")
    later = docs.select(F.expr("timestamp + interval 1 hour").alias("timestamp"), "snapshot_ts")
    ahead = MO.arrival_ticks(docs.withColumn("snapshot_ts", F.expr("snapshot_ts + interval 1 day")))
    assert not MO.with_lateness(later, earlier=MO.arrival_ticks(docs)).first().dropped
    assert MO.with_lateness(later, earlier=ahead).first().dropped
