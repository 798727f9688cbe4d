"""The jobs over a folder of tables, on small made-up ones: what each rule gives, worked out by hand or in plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib

import pytest

from ondine.llm import queries

LONG = " ".join(f"long{i}" for i in range(60_000))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Texts in two made-up languages; every fifth is bad and shouts. Odd rows follow."""
    rng, path = random.Random(21), str(tmp_path_factory.mktemp("tables"))
    rows = []
    for i in range(300):
        lang = i % 2
        text = (" !! " if i % 5 == 0 else " ").join(("the" if lang == 0 else "und") + f"w{rng.randrange(60)}" for _ in range(50))
        rows.append((i, text, ["en", "de"][lang], "ab"[i % 3 == 0]))
    rows += [(400, None, "en", None), (401, "", None, "a"), (402, LONG, None, "b"), (403, "X" + LONG[1:], None, "b"),
             (404, rows[7][1].upper(), "de", "a"), (405, "123 ?", None, "c")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, rows[7][1]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_nearest_vectors_scale_down_and_skip_broken_ones(spark, tmp_path):
    rng = random.Random(22)
    good = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(150)]
    broken = [(200, [float("nan")] * 6), (300, [float("-inf")] * 6), (400, None), (500, [None] * 6)]
    spark.createDataFrame(good + broken, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in good}
    expected = []
    for query in (0, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best[:10], 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect())) == expected


def test_urls_are_judged_by_host_and_path(spark, tmp_path):
    urls = {"https://a.NET/x": ("a.net", "/x", "net/", "block"), "http://www.example.net/en/?q": ("www.example.net", "/en/", "example.net/en/", "allow"),
            "http://example.com/de/1#f": ("example.com", "/de/1", "example.com/de/", "block"), "http://example.com/d": ("example.com", "/d", None, "allow"),
            "x://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"), "a.net/x": ("", "", None, "allow"), None: ("", "", None, "allow")}
    spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.judged_urls(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(urls.values()))


def test_near_copies_count_whole_texts(spark, root):
    path, rows = root
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_copy_groups(spark, path).collect()}
    assert len(found) == len(rows)
    assert found[400] == (0, 400) and found[401] == (0, 401) and found[405] == (1, 405)
    assert found[402] == (59_998, 402) and found[403] == (59_998, 402) and found[404][1] == 7


def test_languages_of_held_out_documents(spark, root):
    path, rows = root
    found = {r.doc_id: r for r in queries.document_languages(spark, path).collect()}
    assert all(found[i].held_out == (fold(i, 3) == 1) and 0 <= found[i].score <= 1 for i, *_ in rows)
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[:300])
    assert [found[i].lang_pred for i in (400, 401, 405)] == ["und"] * 3


def test_quality_of_held_out_documents(spark, root):
    path, rows = root
    found = {r.doc_id: r for r in queries.document_quality(spark, path).collect()}
    assert len(found) == len(rows)
    assert all(r.held_out == (fold(i, 4) == 2) and r.predicted == (r.score >= 0.7) for i, r in found.items())
    held_out = [i for i in range(300) if found[i].held_out]
    assert sum(found[i].predicted == (i % 5 != 0) for i in held_out) >= 0.95 * len(held_out)


def test_sources_share_the_mix_by_weight(spark, root):
    path, rows = root
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    of: dict[str | None, int] = {}
    for i, _, _, source in rows:
        of[source] = of.get(source, 0) + size[i]
    # By code point a, b, c and null weigh 3, 1, 2, 3. All but b would exceed twice their size, so b gets the rest.
    target = {s: 2 * of[s] for s in ("a", "c", None)}
    target["b"] = min(1.5 * sum(of.values()) - sum(target.values()), 2 * of["b"])
    for r in queries.mixed_sources(spark, path).collect():
        source = next(s for i, _, _, s in rows if i == r.doc_id)
        assert (r.size, r.source_size) == (size[r.doc_id], of[source]) and r.target == pytest.approx(target[source])
        assert r.taken <= 2 * r.size


def test_leaks_and_repeated_lines(spark, root):
    path, rows = root
    leaks = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, path).collect()}
    assert leaks == {(7, 1), (404, 1)}
    texts = {r.doc_id: r.text for r in queries.deduplicated_lines(spark, path).collect()}
    assert texts == {i: text for i, text, *_ in rows}  # single lines are no passages
