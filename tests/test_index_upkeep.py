"""Index upkeep, dashboard, show suggestions and polling budget against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ondine.operators import themes as TH
from ondine.operators import upkeep as U
from ondine.plans import collector, topic
from ondine.sources import sinks
from ondine.sources import tables as T


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_polling_budget(spark, request, folder):
    root = request.getfixturevalue(folder)
    polls = {(r.station_id, r.polled_at): r for r in T.read_responses(spark, root).drop("body").collect()}
    number = {c: i for i, c in enumerate(sorted({r.cycle_id for r in polls.values()}))}
    seen = defaultdict(set)
    for r in collector.collect_observations(spark, root).select(
            "cycle_id", "station_id", "step_id", "broadcast_start").collect():
        if r.step_id or r.broadcast_start:
            seen[r.station_id, r.step_id or r.broadcast_start].add(number[r.cycle_id])
    for row in collector.polling_budget(spark, root, quota=300).collect():
        days = Counter(r.polled_at.date() for r in polls.values()
                       if r.http_status == 200 and number[r.cycle_id] % row.every == 0)
        airings = sum(any(n % row.every == 0 for n in numbers) for numbers in seen.values())
        most = max(days.values(), default=0)
        assert tuple(row)[1:] == (days.total(), most, most <= 300, airings, len(seen) - airings)


def test_similar_shows(spark):
    # Made-up airings: two shows share a theme list, one has no theme, one aired twice.
    rows = [("show", "a", "A", ["x", "y", "x"]), ("show", "a", None, ["x"]), ("show", "b", "B", ["x"]),
            ("show", "c", None, ["x", "y"]), ("show", "d", "D", None), ("show", None, "E", ["x"]),
            ("music", "f", "F", ["x"]), ("show", "g", "G", ["z", None])]
    airings = spark.createDataFrame(rows, "content_type string, show_id string, show_title string, themes array<string>")
    found = [tuple(r) for r in TH.similar_shows(airings, 1).orderBy("show_id").collect()]
    assert found == [("a", "c", None, round(3 / math.sqrt(10), 9), 1), ("b", "a", "A", round(2 / math.sqrt(5), 9), 1),
                     ("c", "a", "A", round(3 / math.sqrt(10), 9), 1)]
    assert {r.rank for r in TH.similar_shows(airings, 5).where("show_id = 'a'").collect()} == {1, 2}


def test_findings_per_day(spark):
    kind = "doc_id string, snapshot_date date, step_id string, content_type string, themes array<string>, has_podcast boolean"
    one, two = date(2024, 5, 1), date(2024, 5, 2)
    expected = [("same", one, None, "show", ["a"], None), ("new", one, "s", "show", [], True),
                ("moved", None, "s", "show", ["a", "b"], True)]
    stored = [("same", one, None, "show", ["a"], None), ("moved", two, "s", "show", ["b", "a"], True),
              ("gone", two, "s", "blank", None, False)]
    compared = U.compare_with_topic(spark.createDataFrame(expected, kind), spark.createDataFrame(stored, kind))
    assert {r.doc_id: r.finding for r in compared.collect()} == {
        "same": "current", "new": "missing", "moved": "outdated", "gone": "orphaned"}
    assert {tuple(r) for r in U.daily_findings(compared).collect()} == {
        (one, 2, 1, 1, 0, 1, 0, True), (two, 0, 2, 0, 0, 0, 1, False), (None, 1, 0, 0, 1, 0, 0, True)}


def test_reconciled_index_adds_up(spark, small_dir):
    rows = topic.reconcile_index(spark, small_dir).collect()
    assert all(r.expected == r.missing + r.outdated + r.current for r in rows)
    assert sum(r.stored for r in rows) == T.read_history(spark, small_dir).count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_dashboard(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = T.read_history(spark, root).collect()
    as_of = max(d.event_time for d in docs)
    docs = [d for d in docs if d.event_time >= as_of - timedelta(minutes=15)]
    want, latest = set(), {}
    for d in sorted(docs, key=lambda d: (d.event_time, d.doc_id)):
        latest[d.station_id] = d
    for station, d in latest.items():
        label = {"show": d.episode_title, "music": d.track_title, "blank": d.blank_title}.get(d.content_type)
        n = sum(x.station_id == station for x in docs)
        want.add(("playing", station, label, n, None, None))
        if d.is_local_station:
            want.add(("map", station, label, n, *(d.location or (None, None))))
        if d.content_type == "music" and station.startswith("ONDA"):
            want.add(("music", station, label, n, None, None))
    tags = Counter(t for d in docs for t in set(d.themes or []) if t is not None)
    want |= {("themes", t, None, n, None, None) for t, n in tags.items()}
    assert {tuple(r) for r in topic.refresh_dashboard(spark, root).collect()} == want


def test_backfill_rewrites_only_changed_days(spark, small_dir, tmp_path):
    path = str(tmp_path / "index")
    index = U.with_derived_fields(T.read_history(spark, small_dir)).drop("changed")
    later = index.withColumn("snapshot_date", F.date_add("snapshot_date", 30))
    sinks.overwrite_days(index.unionByName(later.withColumn("theme_count", F.lit(-1))), path, files_per_day=1)
    before = {str(f) for f in tmp_path.rglob("*.parquet")}
    days = topic.backfill_days(spark, path)
    assert set(days) == {r[0] for r in later.select("snapshot_date").distinct().collect()}
    kept = {str(f) for f in tmp_path.rglob("*.parquet")} & before
    assert kept == {f for f in before if not any(f"snapshot_date={d}" in f for d in days)}
    assert T.read_days(spark, path).where("theme_count = -1").count() == 0
    assert topic.backfill_days(spark, path) == []
