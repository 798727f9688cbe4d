"""Airing history, programme log, catalogue, similar shows and suggested themes against
plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from ondine.operators import index as I
from ondine.operators import nearest as N
from ondine.operators import themes as TH
from ondine.operators.history import airing_history
from ondine.operators.programme_log import programme_log
from ondine.plans import airings, collector, themes
from ondine.session import scratch_path
from ondine.sources import tables as T
from tests.test_brute_force import py_tokens

LAST = "\U0010ffff"


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def aired(spark, root):
    return [r.asDict() for r in airings.airings(spark, root).collect()]


def seconds(t):
    return None if t is None else math.floor(t.replace(tzinfo=dt.timezone.utc).timestamp())


def utc(df, *columns):
    """Rows with instants as epoch microseconds, whatever the machine's time zone."""
    times = [f"unix_micros({c}) as {c}" for c in columns]
    return df.selectExpr(*[c for c in df.columns if c not in columns], *times).collect()


# ------------------------------------------------------------------------------ history

def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


def test_airing_history(spark, root):
    sent = (I.with_decoded(T.read_messages(spark, root)).filter("reason is null")
            .selectExpr("value", "offset", "unix_micros(try_to_timestamp(_v.snapshot_time)) as seen").collect())
    latest = {}
    for r in sorted(sent, key=lambda r: r.offset):
        v = json.loads(r.value)
        start = v.get("broadcast_start")
        key = (v["station_id"], v.get("step_id") or None, None if v.get("step_id") else start)
        if r.seen is not None and (key[1] or start):
            latest[key, r.seen] = without_nulls({k: x for k, x in v.items() if k not in ("snapshot_time", "is_current")})
    want, of_airing = [], defaultdict(list)
    for (key, seen), content in sorted(latest.items(), key=lambda e: e[0][1]):
        of_airing[key].append((seen, content))
    for key, found in of_airing.items():
        runs = [list(run) for _, run in groupby(found, key=lambda f: f[1])]
        for n, run in enumerate(runs):
            old, new = runs[n - 1][0][1] if n else run[0][1], run[0][1]
            want.append((key[0], key[1], new.get("broadcast_start"), n + 1, run[0][0],
                         runs[n + 1][0][0] if n + 1 < len(runs) else None, len(run),
                         sorted(k for k in {*old, *new} if old.get(k) != new.get(k)), new))
    got = [(r.station_id, r.step_id, r.broadcast_start, r.version, r.valid_from, r.valid_to, r.sightings, r.changed,
            json.loads(r.content)) for r in utc(airings.airing_history(spark, root), "valid_from", "valid_to")]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[3] > 1 for r in got)


def test_history_compares_values_not_texts(spark):
    """Made-up records: other key order, null members, a content that returns, a record sent again."""
    def record(offset, minute, text):
        text = text.replace("@", f'"station_id": "A", "step_id": "s", "snapshot_time": "2025-01-01T00:0{minute}:00+00:00"')
        return ("A", text, 0, offset, None)
    rows = [record(1, 1, '{@, "themes": ["a", "b"], "x": {"p": 1, "q": null}}'),
            record(2, 2, '{"x": {"p": 1.0}, "is_current": true, "themes": ["a", "b"], @}'),
            record(3, 3, '{@, "themes": ["b", "a"], "x": {"p": 1}}'),
            record(4, 4, '{@, "themes": ["a", "b"], "x": {"p": 1}, "y": null}'),
            record(5, 2, '{@, "themes": ["a", "b"], "x": {"p": 1}}')]
    messages = spark.createDataFrame(rows[::-1], "key string, value string, partition int, offset long, timestamp timestamp")
    got = airing_history(I.with_decoded(messages)).orderBy("version").collect()
    assert [(r.version, r.sightings, r.changed) for r in got] == [(1, 2, []), (2, 1, ["themes"]), (3, 1, ["themes"])]
    assert got[2].valid_to is None and got[0].content == got[2].content


# -------------------------------------------------------------------------------- log

def painted_log(rows, planned):
    """Each second painted by all rows that cover it, the best one last."""
    log = []
    for station in {r["station_id"] for r in rows}:
        own = [(1, a, b, r["step_id"], r["start_key"] or "", (r["content_type"], r["title"])) for r in rows
               for a, b in [(seconds(r["start_time"]), seconds(r["end_time"]))]
               if r["station_id"] == station and a is not None and b is not None and a <= b]
        if not own:
            continue
        begin, end = min(r[1] for r in own), max(r[2] for r in own)
        owners = [None] * (end - begin + 1)
        own += planned.get(station, [])
        own.sort(key=lambda r: (r[3] is None, r[3] or "", -r[2], r[4]), reverse=True)
        own.sort(key=lambda r: r[:2])
        for r in own:
            first, last = max(r[1], begin), min(r[2], end)
            if first <= last:
                owners[first - begin:last - begin + 1] = [r] * (last - first + 1)
        at = begin
        for r, run in groupby(owners):
            n = len(list(run))
            kind, title = r[5] if r else (None, None)
            log.append((station, at, at + n - 1, "unknown" if r is None else "aired" if r[0] else "planned",
                        r[3] if r else None, kind, title))
            at += n
    return sorted(log, key=repr)


def as_log(df):
    return sorted([(r.station_id, r.from_time // 10**6, r.to_time // 10**6, r.source, r.step_id, r.content_type, r.title)
                   for r in utc(df, "from_time", "to_time")], key=repr)


def planned_rows(schedule):
    found = defaultdict(list)
    for r in schedule:
        step = json.loads(r["step"])
        if "diffusion" in step:
            kind, title = "show", (step["diffusion"] or {}).get("title")
        elif "track" in step:
            kind, title = "music", (step["track"] or {}).get("title")
        else:
            kind, title = "blank", step.get("title", "Unknown")
        if title and title.startswith("%{") and title.endswith("}"):
            title = None
        found[r["station_id"]].append((0, r["start"], r["end"], r["step_id"] or None, r["step"], (kind, title)))
    return found


def test_programme_log(spark, root):
    rows = [r.asDict() for r in airings.airings(spark, root).selectExpr(
        "* except (start_time, end_time)", "cast(start_time as timestamp_ntz)", "cast(end_time as timestamp_ntz)").collect()]
    planned = planned_rows([r.asDict() for r in T.read_schedule(spark, root).collect()])
    assert as_log(airings.programme_log(spark, root)) == painted_log(rows, planned)


def test_log_of_overlaps_and_holes(spark):
    """Made-up grid: nested, equal and touching rows, holes, and rows over several hours and days."""
    rng = np.random.default_rng(5)
    day = dt.datetime(2025, 1, 1)
    rows, plan = [], []
    for n in range(60):
        start = day + dt.timedelta(seconds=int(rng.integers(0, 200)) * 900)
        end = start + dt.timedelta(seconds=int(rng.choice([-1, 0, 899, 900, 3600, 30000])), microseconds=int(rng.integers(0, 2)) * 500000)
        step = None if n % 7 == 0 else f"s{n % 40:02}"
        rows.append({"station_id": "AB"[n % 2], "step_id": step, "start_key": None if step else f"k{n}", "start_time": start,
                     "end_time": None if n % 11 == 0 else end, "content_type": "show", "title": str(n)})
        first = int(rng.integers(-5, 205)) * 900 + seconds(day)
        plan.append({"step_id": ["", None, f"p{n}"][n % 3], "station_id": "ABC"[n % 3], "start": first,
                     "end": first + int(rng.choice([-1, 600, 899, 7200])), "step": json.dumps({"title": f"%{{{n}}}" if n % 5 == 0 else str(n)})})
    frame = spark.createDataFrame(
        [tuple(r.values()) for r in rows], "station_id string, step_id string, start_key string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, content_type string, title string").selectExpr(
        "* except (start_time, end_time)", "timestamp(start_time) as start_time", "timestamp(end_time) as end_time")
    schedule = spark.createDataFrame([tuple(r.values()) for r in plan], "step_id string, station_id string, start long, end long, step string")
    got = as_log(programme_log(frame, schedule))
    assert got == painted_log(rows, planned_rows(plan))
    assert {r[3] for r in got} == {"aired", "planned", "unknown"}
    assert programme_log(frame.limit(0), schedule).count() == 0


# -------------------------------------------------------------------------- catalogue

def named_in(step):
    show = step.get("diffusion") or {}
    of, podcast, track = show.get("show") or {}, show.get("podcastEpisode") or {}, step.get("track") or {}
    yield "show", of.get("id"), of.get("title"), None
    yield "episode", show.get("id"), show.get("title"), of.get("id") or None
    yield "podcast", podcast.get("id"), podcast.get("title"), show.get("id") or None
    yield "track", track.get("id"), track.get("title"), None
    for edge in (show.get("taxonomiesConnection") or {}).get("edges") or []:
        node = edge["node"]
        if node["type"] in ("theme", "tag", "dossier"):
            yield node["type"], node["path"], node.get("title"), None


def test_catalogue(spark, root):
    usable = utc(collector.triaged(spark, root).filter("status = 'ok'").select("station_id", "polled_at", "grid"), "polled_at")
    seen, on_air, latest, links = defaultdict(list), defaultdict(set), {}, set()
    for r in sorted(usable, key=lambda r: (r.polled_at, r.station_id)):
        for step in map(json.loads, r.grid):
            airing = (r.station_id, step.get("id") or step.get("start") or None)
            for kind, name, title, parent in named_in(step):
                if name:
                    seen[kind, name].append(r.polled_at)
                    on_air[kind, name] |= {airing} if airing[1] else set()
                    latest[kind, name] = (title, parent)
                    if kind in ("theme", "tag", "dossier") and step["diffusion"].get("id"):
                        links.add((step["diffusion"]["id"], kind, name))
    want = [(*key, *latest[key], min(seen[key]), max(seen[key]), len(on_air[key])) for key in seen]
    rows = utc(collector.build_catalogue(spark, root), "first_seen", "last_seen")
    got = [(r.kind, r.id, r.title, r.parent_id, r.first_seen, r.last_seen, r.airings) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[0] for r in got} == {"show", "episode", "podcast", "track", "theme", "tag", "dossier"}
    path = scratch_path(spark, "test_catalogue")
    collector.write_catalogue(T.read_responses(spark, root), path)
    assert {tuple(r)[:3] for r in spark.read.parquet(f"{path}/episode_links").collect()} == links
    assert spark.read.parquet(f"{path}/tag").count() == sum(r[0] == "tag" for r in got)


# ----------------------------------------------------------------------- similar things

def cosine(a, b):
    norm = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
    return round(sum(x * b.get(f, 0) for f, x in a.items()) / norm, 9) if norm else 0.0


def test_nearest_finds_what_a_full_comparison_finds(spark):
    """Random sparse vectors with a few features that most of them have."""
    rng = np.random.default_rng(3)
    table = {f"{side}{n}": {f"f{int(f)}": float(w) for f, w in zip(rng.zipf(1.3, 12) % 300, rng.random(12) + .01)}
             for side in "qi" for n in range(150)}
    vectors = N.unit_vectors(spark.createDataFrame(
        [(i, f, w) for i, v in table.items() for f, w in v.items()], "id string, feature string, weight double")).cache()
    got = defaultdict(dict)
    for r in N.nearest(vectors.where("id like 'q%'"), vectors.where("id like 'i%'"), 4).collect():
        got[r.query_id][r.item_id] = r.similarity
    for q in (q for q in table if q[0] == "q"):
        every = {i: cosine(table[q], table[i]) for i in table if i[0] == "i"}
        limit = max(sorted(every.values())[-4], 1e-9)
        assert got[q] == pytest.approx({i: s for i, s in every.items() if s >= limit}, abs=2e-9)


def test_recommended_shows(spark, root, aired):
    profiles = defaultdict(Counter)
    for r in aired:
        if r["content_type"] == "show" and r["show_id"] is not None:
            profiles[r["show_id"]].update({t for t in r["themes"] or [] if t is not None})
    want = set()
    for a in profiles:
        best = sorted((-cosine(profiles[a], profiles[b]), b) for b in profiles if b != a)
        want |= {(a, b, -s, n + 1) for n, (s, b) in enumerate(best[:5]) if s < 0}
    assert {(r.show_id, r.suggested_id, r.similarity, r.rank) for r in themes.recommend_shows(spark, root).collect()} == want


def test_suggested_themes(spark, root, aired):
    shows = [(r, Counter(py_tokens(" ".join(r[c] for c in ("title", "show_title", "description") if r[c] is not None))),
              {t for t in r["themes"] or [] if t is not None}) for r in aired if r["content_type"] == "show"]
    tagged = [s for s in shows if s[2]]
    holders = Counter(t for _, words, _ in tagged for t in words)
    weigh = lambda words: {t: n * math.log((len(tagged) + 1) / (holders[t] + 1)) for t, n in words.items()}
    offered = [(r, weigh(words), found) for r, words, found in tagged]
    want = {}
    for r, words, found in shows:
        if found:
            continue
        mine = weigh(words)
        near = sorted(((-cosine(mine, w), o["station_id"], o["step_id"] or LAST, str(o["start_time"] or LAST)), n)
                      for n, (o, w, _) in enumerate(offered))[:10]
        near = [(-key[0], offered[n][2]) for key, n in near if key[0] < 0]
        scores = Counter()
        for s, carried in near:
            scores.update({t: s for t in carried})
        best = sorted((-round(s / sum(x for x, _ in near), 9), t) for t, s in scores.items())[:3]
        want |= {(r["station_id"], r["step_id"], r["start_time"], n + 1): (t, -s) for n, (s, t) in enumerate(best)}
    got = {(r.station_id, r.step_id, r.start_time, r["rank"]): (r.theme, r.score) for r in themes.suggest_themes(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1], abs=2e-9) for k in want)


def test_themes_are_suggested_for_no_airings(spark, small_dir):
    none = airings.airings(spark, small_dir).limit(0)
    assert TH.suggest_themes(none).count() == 0 and TH.similar_shows(none).count() == 0
