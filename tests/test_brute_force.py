"""Jobs without a SQL statement, checked against plain-Python versions of their rules."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from ondine.functions import text as X
from ondine.operators import airings as A
from ondine.operators import index as I
from ondine.operators import themes as TH
from ondine.plans import airings, collector, themes, topic
from ondine.sources import tables as T

STOP = set(X.STOP_WORDS)


def py_tokens(text):
    t = "".join(c for c in unicodedata.normalize("NFD", text.lower())
                if not unicodedata.combining(c)).replace("œ", "oe").replace("æ", "ae")
    return [w for w in regex.findall(r"[\p{L}\p{N}]+", t) if w not in STOP]


@pytest.fixture(scope="module")
def broadcast_rows(spark, small_dir):
    return [r.asDict() for r in airings.airings(spark, small_dir).collect()]


def test_analyze_text_matches_python(spark, small_dir, broadcast_rows):
    got = {(r.station_id, r.step_id, r.start_time): list(r.tokens)
           for r in topic.analyze_text(spark, small_dir).collect()}
    for r in broadcast_rows:
        text = " ".join(x for x in (r["title"], r["show_title"], r["description"]) if x is not None)
        assert got[(r["station_id"], r["step_id"], r["start_time"])] == py_tokens(text)


def test_analyze_text_example(spark):
    df = spark.createDataFrame([("L’Été à Paris",)], "t string")
    assert df.select(X.tokens("t")).first()[0] == ["ete", "paris"]
    # made-up text with a ligature, decomposed accents and an elision
    df = spark.createDataFrame([("Œuvre d'été, jusqu’à l’aube",)], "t string")
    assert df.select(X.tokens("t")).first()[0] == ["oeuvre", "ete", "aube"]


def _bm25(rows, terms, k=10):
    query = []
    for t in terms:
        for tok in py_tokens(t):
            if tok not in query:
                query.append(tok)
    docs = [(r, py_tokens(" ".join(x for x in (r["title"], r["show_title"], r["description"])
                                   if x is not None)))
            for r in rows if r["content_type"] == "show"]
    n = len(docs)
    avgdl = sum(len(t) for _, t in docs) / n
    df = {q: sum(1 for _, t in docs if q in t) for q in query}
    scored = []
    for r, toks in docs:
        tf = Counter(toks)
        if not any(q in tf for q in query):
            continue
        s = 0.0
        for q in query:
            if tf[q]:
                idf = math.log(1 + (n - df[q] + 0.5) / (df[q] + 0.5))
                s += idf * tf[q] * 2.2 / (tf[q] + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
        scored.append((s, r))
    scored.sort(key=lambda x: (-x[0], x[1]["station_id"], x[1]["step_id"] or "\U0010ffff",
                               x[1]["start_time"]))
    return scored[:k]


@pytest.mark.parametrize("terms", [("Climat", "forêt"), ("histoire", "l'océan", "VILLE")])
def test_search_shows_matches_python_bm25(spark, small_dir, broadcast_rows, terms):
    want = _bm25(broadcast_rows, terms)
    got = topic.search_shows(spark, small_dir, terms=terms).orderBy("rank").collect()
    assert len(got) == len(want)
    for g, (score, r) in zip(got, want):
        assert (g.station_id, g.step_id) == (r["station_id"], r["step_id"])
        assert g.score == pytest.approx(score, rel=1e-9)


def test_highlight_wraps_only_matching_words(spark, small_dir):
    rows = topic.highlight_matches(spark, small_dir, terms=("Climat", "forêt")).collect()
    assert rows
    for r in rows:
        for text in (r.title_hl, r.description_hl):
            if text is None:
                continue
            for word in regex.findall(r"<em>([^<]*)</em>", text):
                assert py_tokens(word) and py_tokens(word)[0] in ("climat", "foret")
            plain = text.replace("<em>", "").replace("</em>", "")
            for w in regex.findall(r"[\p{L}\p{N}]+", plain):
                if py_tokens(w) and py_tokens(w)[0] in ("climat", "foret"):
                    assert f"<em>{w}</em>" in text


def _pairs(rows):
    c = Counter()
    for r in rows:
        ts = sorted(set(t for t in (r["themes"] or []) if t is not None))
        for i, a in enumerate(ts):
            for b in ts[i + 1:]:
                c[(a, b)] += 1
    return c


def test_theme_communities_match_union_find(spark, small_dir, broadcast_rows):
    nodes = sorted({t for r in broadcast_rows for t in (r["themes"] or []) if t is not None})
    parent = {t: t for t in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), n in _pairs(broadcast_rows).items():
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for t in nodes:
        groups[find(t)].append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.theme: (r.community, r.size) for r in themes.theme_communities(spark, small_dir).collect()}
    assert got == want


def test_theme_rank_matches_dense_power_iteration(spark, small_dir, broadcast_rows):
    nodes = sorted({t for r in broadcast_rows for t in (r["themes"] or []) if t is not None})
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in _pairs(broadcast_rows).items():
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    deg = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        spread = np.where(deg > 0, r / np.where(deg > 0, deg, 1), 0.0)
        nr = 0.15 / n + 0.85 * (w.T @ spread + r[deg == 0].sum() / n)
        if np.abs(nr - r).max() < 1e-16:
            r = nr
            break
        r = nr
    got = {x.theme: x.rank_score for x in themes.theme_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    for t in nodes:
        assert got[t] == pytest.approx(r[idx[t]], abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    rough = {x.theme: x.rank_score for x in themes.comparable_theme_rank(spark, small_dir).collect()}
    assert rough == pytest.approx({t: r[idx[t]] for t in nodes}, rel=1e-7)


def test_approx_distinct_artists_within_five_percent(spark, small_dir, broadcast_rows):
    exact = defaultdict(set)
    plays = Counter()
    for r in broadcast_rows:
        if r["content_type"] == "music" and r["start_time"] is not None:
            key = (r["station_id"], r["start_time"].date())
            plays[key] += 1
            exact[key].update(a for a in (r["artists"] or []) if a is not None)
    got = airings.approx_distinct_artists(spark, small_dir).collect()
    assert len(got) == len(plays)
    for g in got:
        key = (g.station_id, g.day)
        assert g.plays == plays[key]
        n = len(exact[key])
        assert math.floor(n * 0.95) <= g.approx_artists <= math.ceil(n * 1.05)


def test_duration_quantiles_rank_within_one_percent(spark, small_dir, broadcast_rows):
    values = defaultdict(list)
    for r in broadcast_rows:
        if r["duration_s"] is not None:
            values[r["content_type"]].append(r["duration_s"])
    for g in airings.duration_quantiles(spark, small_dir).collect():
        v = sorted(values[g.content_type])
        assert g.airings == len(v)
        for q, est in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            exact_rank = math.ceil(q * len(v))
            assert est in v
            lo = v.index(est) + 1
            hi = len(v) - v[::-1].index(est)
            assert lo - 0.01 * len(v) - 1 <= exact_rank <= hi + 0.01 * len(v) + 1


def test_published_messages_decode_back_to_observations(spark, small_dir):
    msgs = collector.publish_messages(spark, small_dir).collect()
    obs = {(r.station_id, r.snapshot_time, r.step_pos): r
           for r in collector.collect_observations(spark, small_dir).collect()}
    assert len(msgs) == len(obs)
    for m in msgs:
        v = json.loads(m.value)
        o = obs[(v["station_id"], m.snapshot_time, m.step_pos)]
        assert m.key == (o.station_id or None)
        assert v["content_type"] == o.content_type and v["step_id"] == o.step_id
        assert v["themes"] == list(o.themes) and v["is_current"] == o.is_current
        assert v["snapshot_time"].endswith("+00:00")
        present = set(v)
        if o.content_type == "show":
            assert "current_show" in present and "current_track" not in present
            assert ("podcast_episode" in present) == o.has_podcast
            assert v["current_show"]["title"] == o.episode_title
        elif o.content_type == "music":
            assert "current_track" in present and "current_show" not in present
            a = v["current_track"]["artists"]
            assert (a if isinstance(a, list) or a is None else [a]) == (
                list(o.artists) if o.artists is not None else None)
        else:
            assert v["blank_title"] == o.blank_title


def test_index_job_decodes_own_messages(spark, small_dir):
    """Messages the collector publishes are accepted by the indexer (no rejects)."""
    msgs = collector.publish_messages(spark, small_dir).selectExpr(
        "key", "value", "0 AS partition",
        "CAST(row_number() OVER (ORDER BY snapshot_time, step_pos) AS BIGINT) AS offset",
        "snapshot_time AS timestamp")
    decoded = I.with_decoded(msgs)
    assert decoded.filter("reason IS NOT NULL").count() == 0


def test_with_lateness_matches_replayed_watermark(spark, small_dir):
    docs = I.documents(T.read_messages(spark, small_dir)).select(
        "partition", "offset", "timestamp", "snapshot_ts").collect()
    ticks = defaultdict(list)
    for d in docs:
        ticks[int(d.timestamp.timestamp()) // 60].append(d)
    seen_max, kept = None, set()
    for tick in sorted(ticks):
        wm = None if seen_max is None else seen_max.timestamp() - 600
        for d in ticks[tick]:
            if wm is None or d.snapshot_ts.timestamp() >= wm:
                kept.add((d.partition, d.offset))
        tmax = max(d.snapshot_ts for d in ticks[tick])
        seen_max = tmax if seen_max is None else max(seen_max, tmax)
    rows = topic.with_lateness(spark, small_dir).collect()
    assert {(r.partition, r.offset) for r in rows if r.dropped is None} == kept
    assert sum(r.dropped or 0 for r in rows) == len(docs) - len(kept)
