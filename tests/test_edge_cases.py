"""Edge cases of the column rules, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ondine import schemas
from ondine.functions import columns as C
from ondine.operators import airings as A
from ondine.operators import collect as CO
from ondine.operators import index as I
from ondine.operators import monitoring as MO
from ondine.operators import themes as TH
from ondine.plans.stations import within_radius

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 6, 4, 17, 48, 5, 120340, tzinfo=UTC)


def responses(spark, bodies, status=200):
    rows = [(1, f"ST{i}", T0 + dt.timedelta(seconds=i), status if not isinstance(b, tuple) else b[0],
             b if not isinstance(b, tuple) else b[1]) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def grid(*steps):
    return json.dumps({"data": {"grid": list(steps)}})


def test_triage_statuses(spark):
    bodies = [
        (400, "<html>bad</html>"), (None, None), (200, json.dumps({"errors": [], "data": {"grid": [{"id": "a"}]}})),
        (200, json.dumps({"data": {"grid": None}})), (200, json.dumps({"data": None})),
        (200, "not json"), (200, json.dumps({"data": {"grid": []}})), (200, json.dumps({"data": {}})),
        (200, json.dumps({})), (200, grid({"id": "x", "start": 1, "end": 2, "title": "t"})),
        (200, json.dumps({"data": {"grid": {"a": 1}}})),
    ]
    got = {r.station_id: r.status for r in CO.with_triage(responses(spark, bodies)).collect()}
    want = ["http_error", "http_error", "api_error", "no_data", "no_data", "no_data", "empty",
            "empty", "empty", "ok", "no_data"]
    assert got == {f"ST{i}": w for i, w in enumerate(want)}
    counted = CO.with_triage(responses(spark, bodies)).filter("counted_request").count()
    assert counted == sum(1 for b in bodies if b[0] == 200)


def observe(spark, *steps, station="ST"):
    r = spark.createDataFrame([(1, station, T0, 200, grid(*steps))], schemas.RESPONSES)
    roster = spark.createDataFrame(
        [(0, "LOCAL_A", "local", 12.5, 30.25), (1, "NAT", "national", None, None)],
        schemas.STATIONS)
    return CO.observations_full(r, roster).orderBy("step_pos").collect()


def test_step_classification_and_dropped_empty_shows(spark):
    rows = observe(spark,
                   {"id": "a", "diffusion": None},           # show, dropped
                   {"id": "b", "diffusion": {}},             # show, dropped
                   {"id": "c", "diffusion": {"id": None}},   # show, kept
                   {"id": "d", "diffusion": {"title": "x"}, "track": {"title": "y"}},
                   {"id": "e", "track": None},               # music with null fields
                   {"title": "filler"})
    assert [(r.step_pos, r.content_type) for r in rows] == [
        (2, "show"), (3, "show"), (4, "music"), (5, "blank")]
    assert rows[2].track_title is None and rows[2].artists is None
    assert rows[3].step_id == ""                              # absent id


def test_ids_titles_and_artists(spark):
    rows = observe(spark,
                   {"id": None, "title": None},
                   {"id": "m1", "track": {"mainArtists": "A", "albumTitle": "X"}},
                   {"id": "m2", "track": {"mainArtists": ["A", "B"]}},
                   {"id": "b2"})
    assert rows[0].step_id is None and rows[0].blank_title is None
    assert rows[1].artists == ["A"] and rows[1].album == "X"
    assert rows[2].artists == ["A", "B"]
    assert rows[3].blank_title == "Unknown"


def test_times_live_flag_and_themes(spark):
    start = int(T0.timestamp()) - 10
    rows = observe(spark,
                   {"id": "s", "start": 0, "end": start + 100, "diffusion": {
                       "taxonomiesConnection": {"edges": [
                           {"node": {"type": "theme", "path": "a/b"}}, {"node": {"type": "tag", "path": "c"}},
                           {"node": {"type": "theme", "path": ""}}, {"node": {"type": "theme", "path": "a/b"}}]},
                       "podcastEpisode": {}}},
                   {"id": "t", "start": start, "end": int(T0.timestamp()), "diffusion": {
                       "taxonomiesConnection": None, "podcastEpisode": {"id": "p", "duration": 5}}})
    assert rows[0].broadcast_start is None and rows[0].is_current is False
    assert rows[0].themes == ["a/b", "a/b"] and rows[0].has_podcast is False
    # the poll instant has a fraction, the end does not: just after the end
    assert rows[1].is_current is False and rows[1].themes == [] and rows[1].has_podcast is True


def test_local_station_from_roster_membership(spark):
    local = observe(spark, {"id": "x", "title": "t"}, station="LOCAL_A")[0]
    assert local.is_local_station and local.lat == pytest.approx(12.5)
    other = observe(spark, {"id": "x", "title": "t"}, station="LOCAL_UNKNOWN")[0]
    assert other.is_local_station is False and other.lat is None


def test_station_name_and_brand(spark):
    df = spark.createDataFrame([("ONDA_HIP_HOP",), ("ONDA_80S",), ("onda_rock",), ("",),
                                ("LUMENREGION_X",), ("OTHER",)], "id string")
    got = df.select(C.station_name("id").alias("n"), C.station_brand("id").alias("b")).collect()
    assert [r.n for r in got] == ["Onda Hip Hop", "Onda 80S", "Onda Rock", "", "Lumenregion X", "Other"]
    assert [r.b for r in got] == ["Onda", "Onda", None, None, "Lumen Région", None]


def test_iso_text(spark):
    df = spark.createDataFrame([(dt.datetime(2031, 6, 4, 16, 5, tzinfo=UTC),),
                                (T0,), (None,)], "t timestamp")
    got = [r[0] for r in df.select(C.iso_text("t")).collect()]
    assert got == ["2031-06-04T16:05:00+00:00", "2031-06-04T17:48:05.120340+00:00", None]


def records(spark, values):
    rows = [(None if v is None or isinstance(v, str) and v.startswith("{oops") else "K", v, 0, i,
             T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def doc(**kw):
    base = {"station_id": "LUMENREGION_X", "snapshot_time": "2031-06-04T17:48:05.120340+00:00",
            "step_id": "s1", "broadcast_start": "2031-06-04T16:00:00+00:00",
            "broadcast_end": "2031-06-04T18:00:00+00:00", "content_type": "blank",
            "themes": []}
    base.update(kw)
    return json.dumps(base)


def test_decode_rejects_and_enrichment(spark):
    values = [None, "{oops", "[1, 2]", json.dumps({"station_id": "X"}),
              doc(), doc(step_id="s2", content_type="music", themes=["z/a", "b", "z/c"],
                         current_track={"title": "%{x}", "artists": ["A", "B"], "album": "X",
                                        "year": "n/a"}),
              doc(snapshot_time="2031-06-04T23:59:59.999900+00:00", broadcast_end=None,
                  current_track={"musical_group_name": "G", "album_title": "T", "year": "1999"})]
    d = I.with_decoded(records(spark, values))
    reasons = [r.reason for r in d.orderBy("offset").collect()]
    assert reasons == ["null_value", "invalid_json", "invalid_json", "missing_keys", None, None, None]
    e = I.enrich(d).orderBy("offset").collect()
    assert e[0].doc_id == "LUMENREGION_X_2031-06-04T17:48:05.120340+00:00"
    assert e[0].event_time == dt.datetime(2031, 6, 4, 17, 48, 5, 120000)
    assert e[0].is_currently_live is True and e[0].theme_count == 0
    assert e[0].theme_categories == [] and e[0].station_brand == "Lumen Région"
    assert e[1].theme_count == 3 and e[1].theme_categories == ["z", "b"]
    assert e[1].track_title is None and e[1].artist == "A, B" and e[1].album == "X"
    assert e[1].release_year is None
    assert e[2].is_currently_live is None and e[2].artist == "G" and e[2].album == "T"
    assert e[2].release_year == 1999
    assert e[2].snapshot_date == dt.date(2031, 6, 4)


def test_last_step_of_a_poll_wins(spark):
    values = [doc(step_id=f"s{i}") for i in range(3)]
    latest = I.latest_per_doc(I.enrich(I.with_decoded(records(spark, values)))).collect()
    assert len(latest) == 1 and latest[0].step_id == "s2"


def test_airings_collapse_sightings_and_key_idless_steps_by_start(spark):
    values = []
    for k in range(12):
        snap = f"2031-06-04T17:{k:02d}:00+00:00"
        values.append(doc(snapshot_time=snap, step_id="a",
                          has_podcast=k >= 6))
        values.append(doc(snapshot_time=snap, step_id="", broadcast_start="2031-06-04T17:00:00+00:00"))
        values.append(doc(snapshot_time=snap, step_id=None, broadcast_start=None))
    out = A.distinct_broadcasts(I.enrich(I.with_decoded(records(spark, values)))).orderBy(
        "step_id").collect()
    assert len(out) == 2
    by_id = {r.step_id: r for r in out}
    assert by_id["a"].sightings == 12 and by_id["a"].has_podcast is True
    assert by_id[None].start_time == dt.datetime(2031, 6, 4, 17, 0)
    assert by_id["a"].duration_s == 7200          # 16:00:00 to 18:00:00, no +1


def test_live_at_boundaries_are_inclusive(spark):
    values = [doc(step_id="a", broadcast_start="2031-06-04T16:00:00+00:00",
                  broadcast_end="2031-06-04T17:00:00+00:00"),
              doc(step_id="b", broadcast_start="2031-06-04T17:00:00+00:00",
                  broadcast_end="2031-06-04T18:00:00+00:00"),
              doc(step_id="c", broadcast_start="2031-06-04T17:00:00+00:00", broadcast_end=None)]
    air = A.distinct_broadcasts(I.enrich(I.with_decoded(records(spark, values))))
    live = sorted(r.step_id for r in A.live_at(air, "2031-06-04 17:00:00").collect())
    assert live == ["a", "b"]
    now = A.now_playing(air, "2031-06-04 17:00:00").collect()
    assert [r.step_id for r in now] == ["b"]


def test_theme_hierarchy_prefixes(spark):
    df = spark.createDataFrame([(["a/b/c", "a"],), (["/"],)], "themes array<string>")
    got = {(r.prefix, r.depth): r.airings for r in TH.theme_hierarchy(df).collect()}
    assert got == {("a", 1): 1, ("a/b", 2): 1, ("a/b/c", 3): 1, ("", 1): 1, ("/", 2): 1}


def test_special_events_against_trailing_day(spark):
    rows = []
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    for h in range(30):
        n = 1 if h < 29 else 5
        for j in range(n):
            rows.append(("ST", f"{h}-{j}", base + dt.timedelta(hours=h, minutes=j), ["x"]))
    df = spark.createDataFrame(rows, "station_id string, step_id string, start_time timestamp, "
                                     "themes array<string>")
    got = TH.special_events(df).collect()
    assert [(r.theme, r.airings, r.baseline) for r in got] == [("x", 5, 1.0)]


def test_within_radius(spark):
    roster = spark.createDataFrame(
        [(0, "PARIS", "local", 48.8566, 2.3522), (1, "LYON", "local", 45.7640, 4.8357),
         (2, "NAT", "national", None, None)], schemas.STATIONS)
    got = within_radius(roster, 48.8566, 2.3522, 400).collect()
    assert [(r.station_id, r.rank) for r in got] == [("PARIS", 1), ("LYON", 2)]
    assert got[1].distance_km == pytest.approx(391.5, abs=0.5)


def test_pagerank_without_edges_and_with_isolated_nodes(spark):
    from ondine.operators import graph as G
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    no_edges = spark.createDataFrame([], "src string, dst string, weight double")
    ranks = {r.node: r.rank for r in G.pagerank(nodes, no_edges).collect()}
    assert ranks == pytest.approx({"a": 1 / 3, "b": 1 / 3, "c": 1 / 3})
    # a-b linked, c isolated: a and b are symmetric; ranks sum to 1; c gets the fixed point
    edges = spark.createDataFrame([("a", "b", 2.0)], "src string, dst string, weight double")
    ranks = {r.node: r.rank for r in G.pagerank(nodes, edges).collect()}
    iso = (0.15 / 3) / (1 - 0.85 / 3)
    assert ranks["c"] == pytest.approx(iso, abs=1e-12)
    assert ranks["a"] == pytest.approx(ranks["b"], abs=1e-12)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-12)


def test_pagerank_is_as_accurate_as_asked_on_a_slow_graph(spark):
    """Two far ends of a path exchange rank slowly; the exact ranks come from a linear system."""
    import numpy as np

    from ondine.operators import graph as G
    n = 12
    w = np.zeros((n, n))
    for i in range(n - 1):
        w[i, i + 1] = w[i + 1, i] = 1 + 50 * (i % 2)
    exact = np.linalg.solve(np.eye(n) - 0.85 * w / w.sum(axis=0), np.full(n, 0.15 / n))
    nodes = spark.range(n).withColumnRenamed("id", "node")
    edges = spark.createDataFrame([(i, i + 1, float(w[i, i + 1])) for i in range(n - 1)], "src long, dst long, weight double")
    ranks = {r.node: r.rank for r in G.pagerank(nodes, edges, accuracy=1e-3).collect()}
    assert ranks == pytest.approx(dict(enumerate(exact)), rel=1e-3)
    with pytest.raises(RuntimeError):
        G.pagerank(nodes, edges, max_iter=10)


def test_components_of_a_small_graph(spark):
    from ondine.operators import graph as G
    nodes = spark.createDataFrame([(x,) for x in "abcdef"], "node string")
    edges = spark.createDataFrame([("b", "c"), ("d", "c"), ("f", "e")], "src string, dst string")
    got = {r.node: r.label for r in G.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "e", "f": "e"}


def test_components_of_a_long_chain(spark):
    from ondine.operators import graph as G
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "src long, dst long")
    nodes = spark.range(301).withColumnRenamed("id", "node")
    assert {r.label for r in G.connected_components(nodes, edges).collect()} == {0}


def test_an_hour_far_above_a_stations_mean_is_an_anomaly(spark):
    start = dt.datetime(2031, 6, 4, tzinfo=UTC)
    hours = [start + dt.timedelta(hours=h) for h in range(12)]
    polls = spark.createDataFrame([(s, h) for s in ("BUSY", "EVEN") for h in hours], "station_id string, polled_at timestamp")
    seen = [("BUSY", h) for h in hours for _ in range(50 if h == hours[7] else 2)] + [("EVEN", h) for h in hours]
    observed = spark.createDataFrame(seen, "station_id string, snapshot_time timestamp")
    found = MO.activity_anomalies(polls, observed).collect()
    assert [(r.station_id, r.documents, r.mean) for r in found] == [("BUSY", 50, 6.0)]
    assert found[0].hour_start == dt.datetime(2031, 6, 4, 7)
    assert found[0].z == pytest.approx(11 ** 0.5)


def test_stations_missing_from_the_roster(spark):
    polls = spark.createDataFrame([("A", T0), ("", T0), ("a", T0), ("a", T0 + dt.timedelta(hours=1))],
                                  "station_id string, polled_at timestamp")
    topic = spark.createDataFrame([("a", T0 + dt.timedelta(hours=2)), ("A", T0), (None, T0)], "key string, timestamp timestamp")
    roster = spark.createDataFrame([("A",)], "station_id string")
    found = {r.station_id: (r.responses, r.messages) for r in MO.unknown_stations(polls, topic, roster).collect()}
    assert found == {"": (1, 0), "a": (2, 1)}


def test_placeholders_are_removed_from_every_text_of_an_index_document(spark):
    value = doc(station_name="%{name}", broadcast_start="%{start}", broadcast_end="%{end}", blank_title="%{t}")
    row = I.as_index_document(I.enrich(I.with_decoded(records(spark, [value])))).first()
    assert [row.station_name, row.broadcast_start, row.broadcast_end, row.blank_title] == [None] * 4
