"""The training-text jobs against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ondine.llm import decontamination, quality_classifier, queries, url_filter
from ondine.llm.fixity_audit import audit_replicas
from ondine.llm.jaccard_join import near_copies, one_of_each
from ondine.llm.language_id import fit_languages, language_of
from ondine.llm.line_dedup import remove_repeated_lines
from ondine.llm.quality_classifier import fit_quality, quality_of
from ondine.llm.source_mixing import mix_sources
from ondine.llm.top_k_search import top_k
from ondine.llm.toxicity import fit_chain, toxicity_of

DOCS = "doc_id long, text string, lang string, source string"


def words(rng: random.Random, n: int, kinds: int = 400) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def shingles(text: str | None, n: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if len(found) >= n else (
        {tuple(found)} if found else set())


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, n, percent):
    rng = random.Random(n)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "one"), (1005, "one two"), (None, "one two")]
    for base in range(25):
        text = words(rng, rng.choice([4, 12, 30, 90, 300]))
        for copy in range(4):
            changed = list(text)
            for _ in range(copy * len(text) // 60):
                changed[rng.randrange(len(text))] = "new"
            rows.append((base * 4 + copy, " ".join(changed)))
    rows.append(rows[-1])
    group = {i: i for i, _ in rows if i is not None}
    named = [(i, shingles(t, n)) for i, t in rows if i is not None]
    for a, x in named:
        for b, y in named:
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("extra"))
    found = near_copies(docs, n, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert {r.component_id for r in found if r.doc_id is None} == {1005}
    kept = one_of_each(docs, n, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_repeated_passages_keep_their_first_lines(spark):
    rng = random.Random(1)
    passage = "\n".join(" ".join(words(rng, 9)) for _ in range(12))
    rows = [(2, "top\n" + passage + "\nend", "en", "a"), (1, passage, "en", "a"), (3, "alone\nhere", "en", None),
            (4, None, None, None), (5, "", "en", "a"), (6, "alone", "en", "a"), (6, "alone", "en", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("gone", F.lit(1))
    found = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert found[1].text == passage and found[1].removed_lines == 0
    assert found[2].removed_lines >= 6 and found[2].text.startswith("top\n")
    assert len(found[2].text.split("\n")) + found[2].removed_lines == 14
    assert [found[i].text for i in (3, 4, 5, 6)] == ["alone\nhere", None, "", "alone"]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_passages_go_whole_between_any_neighbours(spark):
    """Made-up lines; each passage of 2 to 6 lines stands between other neighbours each time."""
    rng = random.Random(6)

    def line() -> str:
        return " ".join(words(rng, 9))

    passages = [[line() for _ in range(n)] for n in (2, 3, 4, 5, 6) for _ in range(6)]
    rows = [(i, [line(), *p, line()]) for i, p in enumerate(passages)]
    own = [[line(), line()] for _ in passages]
    rows += [(100 + i, [a, *p, b]) for i, (p, (a, b)) in enumerate(zip(passages, own, strict=True))]
    rows += [(200, ["x"] * 3), (201, ["top", "", "y", "", "end"]), (202, ["head", "", "y", "", "foot"]),
             (203, ["u", "", "v", "w"]), (204, ["t", "u", "", "v", "s"])]
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in rows], "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    for i, (passage, ends) in enumerate(zip(passages, own, strict=True)):
        assert found[i].removed_lines == 0 and found[i].text == "\n".join(rows[i][1])
        assert found[100 + i].text == "\n".join(ends) and found[100 + i].removed_lines == len(passage)
    assert [found[i].removed_lines for i in (200, 201, 202, 203, 204)] == [0, 0, 0, 0, 3]
    assert found[204].text == "t\ns"


def test_top_k_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(5)]) for i in range(200)]
    vectors = spark.createDataFrame([*rows, rows[7], (500, None), (None, [1] * 5)], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id % 50 = 0"), 7).collect()}
    for query in range(0, 200, 50):
        best = sorted((-sum(a * b for a, b in zip(rows[query][1], v, strict=True)), i) for i, v in rows if i != query)[:7]
        assert [found[query, k + 1] for k in range(7)] == [(i, -s) for s, i in best]
    assert top_k(vectors.limit(0), vectors, 3).count() == 0


def test_leaks_are_found_despite_edits(spark):
    rng = random.Random(3)
    item = " ".join(words(rng, 50))
    edited = item[:60] + "x" + item[61:120] + item[121:]
    rows = [(1, "before " + item.upper() + " after"), (2, "so " + edited), (3, " ".join(words(rng, 400))), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in decontamination.with_leaks(docs, benchmark).collect()}
    assert [(x.item_id, x.start, x.end, x.edits) for x in found[1]] == [(9, 7, 7 + len(item), 0)]
    assert [(x.item_id, x.edits) for x in found[2]] == [(9, 2)]
    assert not found[3] and not found[4] and not found[5]


def test_longest_url_rule_wins():
    trie = url_filter.build_trie([("block", "net/"), ("allow", "a.net/en/"), ("block", "a.net/en/x")])
    def verdict(url):
        return (url_filter.match(trie, *url_filter.split_url(url)) or (None, None))[0]
    assert verdict("http://b.A.net/en/y?q") == "a.net/en/"
    assert verdict("http://a.net/en/xyz") == "a.net/en/x"
    assert verdict("http://xa.net/en/") == "net/"
    assert [verdict(u) for u in ("http://a.net", "http://a.com/", "a.net/en/", None, "")] == [None] * 5


def test_damaged_records_are_located(spark):
    rows = [(f"f{i % 2}", i * 50_000, i, f"record {i}") for i in range(60)] + [("f0", None, 90, None)]
    left = spark.createDataFrame(rows, "archive string, offset long, record_id long, record string")
    right = left.where("record_id <> 7").withColumn("record", F.when(F.col("record_id") == 31, "X").otherwise(F.col("record")))
    right = right.unionByName(right.limit(1)).unionByName(
        spark.createDataFrame([("f9", 5, 99, "new")], left.schema))
    found = {r.record_id: r.problem for r in audit_replicas(left, right).collect()}
    assert found == {7: "missing", 31: "altered", 99: "extra"}
    assert audit_replicas(left, left).count() == 0
    assert audit_replicas(left, left.limit(0)).count() == 61


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 90))), "en", rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    docs = spark.createDataFrame([*rows, (901, None, None, "c"), (902, "", None, "a")], DOCS).withColumn("size", F.lit("x"))
    mixed = mix_sources(docs, cycle=(1.0, 5.0, 2.0), budget_share=1.2, max_epochs=2.0)
    again = mix_sources(docs.repartition(7), cycle=(1.0, 5.0, 2.0), budget_share=1.2, max_epochs=2.0)
    copies = {r.doc_id: r.copies for r in mixed.collect()}
    assert copies == {r.doc_id: r.copies for r in again.collect()} and max(copies.values()) <= 2
    total = 0
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("of"),
                                         F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.02 * r.target and r.target <= 2 * r.of
        total += r.target
    assert abs(total - 1.2 * sum(len(t.split()) for _, t, _, _ in rows)) < 1
    assert mix_sources(docs.limit(0)).count() == 0


def test_classifiers_learn_from_part_and_hold_on_the_rest(spark):
    """Texts and their labels are made up: bad ones shout, harmful ones hold the word 'vile'."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        lang, bad, toxic = i % 2, i % 5 == 0, i % 3 == 0
        text = [("the" if lang == 0 else "und") + x for x in words(rng, 60, 50)] + ["vile"] * toxic
        rng.shuffle(text)
        rows.append((i, ("!! " if bad else " ").join(text), ["en", "de"][lang], int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int, toxic int")
    seen, odd = docs.where("doc_id < 300"), spark.createDataFrame([(1, None), (2, ""), (3, "123 !")], "doc_id long, text string")
    language, quality = language_of(fit_languages(seen)), quality_of(fit_quality(docs, seen.select("doc_id", "label")))
    toxicity = toxicity_of(fit_chain(seen.withColumn("rude", F.col("toxic")), ["rude", "toxic"]))
    scored = docs.where("doc_id >= 300").select(
        "*", language("text").alias("of"), quality("text").alias("good"), toxicity("text").alias("chance")).collect()
    assert sum(r.of.lang_pred == r.lang for r in scored) >= 98
    assert sum((r.good >= 0.7) == (r.label == 1) for r in scored) >= 95
    assert sum((r.chance.toxic >= 0.5) == (r.toxic == 1) for r in scored) >= 98
    for r in odd.select(language("text").alias("of"), quality("text").alias("good"), toxicity("text").alias("chance")).collect():
        assert r.of.lang_pred == "und" and 0 <= r.good <= 1 and r.chance.toxic < 0.5
    assert fit_quality(docs.limit(0), docs) is None


@pytest.fixture(scope="module")
def uniform_root(spark, tmp_path_factory):
    """Made-up tables of texts that tell nothing: one in ten is labelled bad, another one toxic."""
    root = str(tmp_path_factory.mktemp("uniform"))
    spark.range(3000).selectExpr("id as doc_id", "'the same words' as text", "concat('l', id div 10 % 11) as lang").write.parquet(
        f"{root}/documents.parquet")
    spark.range(3000).selectExpr("id as doc_id", "int(id % 10 <> 3) as quality", "int(id % 10 = 4) as toxic").write.parquet(
        f"{root}/labels.parquet")
    return root


def test_quality_keeps_to_the_share_of_good_texts_in_capped_samples(spark, uniform_root, monkeypatch):
    monkeypatch.setattr(quality_classifier, "FIT_TEXTS", 150)
    assert abs(queries.document_quality(spark, uniform_root).first().score - 0.9) < 0.05


def test_toxicity_keeps_to_the_share_of_toxic_texts_in_capped_samples(spark, uniform_root, monkeypatch):
    monkeypatch.setattr(queries, "TOXICITY_TEXTS", 150)
    assert abs(queries.document_toxicity(spark, uniform_root).first().toxic - 0.1) < 0.05
