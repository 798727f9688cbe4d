"""Awkward names, repeated rows and overlapping passages; all tables are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ondine.llm import queries
from ondine.llm.line_dedup import remove_repeated_lines
from ondine.llm.source_mixing import mix_sources
from ondine.llm.toxicity import fit_chain, toxicity_of


def cleaned(spark, texts: dict[int, str]) -> dict[int, str]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("a.b", F.lit(7))
    found = remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "a.b", "removed_lines"]
    return {r.doc_id: r.text for r in found.collect()}


def test_one_copy_of_every_passage_stays_whole(spark):
    def text(letters: str) -> str:
        return "\n".join(letters)
    assert cleaned(spark, {1: text("AB"), 2: text("ABC"), 3: text("XBC")}) == {1: text("AB"), 2: text("BC"), 3: "X"}
    found = cleaned(spark, {1: text("LMX"), 5: text("KLMNOPQ"), 7: text("JNOPR"), 9: text("HLMNOPS"), 10: text("PN")})
    for passage in ("LM", "NOP", "MNOP"):
        assert any(text(passage) in rest for rest in found.values())
    assert found[7] == text("JR") and found[9] == text("HS")


def test_random_passages_stay_once_and_go_elsewhere(spark):
    rng = random.Random(21)
    passages = [[f"line {p} {i} {rng.random()}" for i in range(rng.choice([2, 3, 5, 9, 40, 120]))] for p in range(12)]
    texts, own = {}, 0
    for doc in range(60):
        lines = []
        for passage in rng.sample(passages, rng.randrange(4)):
            own += 1
            lines += [f"own {own}", *passage]
        texts[doc] = "\n".join([*lines, f"end {doc}"])
    found = cleaned(spark, texts)
    for passage in passages:
        whole = "\n".join(passage)
        holders = [doc for doc, text in texts.items() if whole in text]
        assert [doc for doc in holders if whole in found[doc]] == holders[:1]
        assert not any(line in found[doc] for doc in holders[1:] for line in passage)
    assert all(line in found[doc].split("\n") for doc, text in texts.items() for line in text.split("\n") if line[:3] in ("own", "end"))


def test_long_text_of_lines(spark):
    long = "\n".join(f"line {i}" for i in range(60_000))
    found = cleaned(spark, {1: long, 2: "top\n" + long + "\nend", 3: "x\n" * 30_000})
    assert found[1] == long and found[2] == "top\nend" and found[3] == "x\n" * 30_000


def test_mix_meets_its_target_with_repeated_rows(spark):
    rows = [(0, "the same ten words again and again in each copy", "a")] * 300 + [
        (i, " ".join(["word"] * 10), "a") for i in range(1, 301)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("a.b", F.lit(1))
    mixed = mix_sources(docs, budget_share=1.5, max_epochs=2.0).withColumn("taken", F.col("copies") * F.col("size"))
    total = mixed.agg(F.sum("taken"), F.first("target"), F.max("copies"), F.count("*")).first()
    assert abs(total[0] - total[1]) <= 0.02 * total[1] and total[2] == 2 and total[3] == 600


def test_categories_may_have_any_name(spark):
    rows = [(i, "vile words" if i % 2 else "kind words", i % 2, 0, i % 2) for i in range(60)]
    names = ["pt-BR", "zh.tw", "a`b"]
    chain = fit_chain(spark.createDataFrame(rows, ["doc_id", "text", *names]), names)
    chances = spark.createDataFrame([("vile",)], "text string").select(toxicity_of(chain)("text").alias("x")).first().x
    assert chances.__fields__ == names and chances[0] > 0.5 > chances[1]


def awkward_tables(spark, folder: str) -> None:
    """Documents with columns that stages might use themselves, and language codes of all kinds."""
    rng = random.Random(22)
    words = [f"w{i}" for i in range(900)]
    langs = ["pt-BR", "zh.tw", "EN", "en", None]
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(words, k=60)) + (" vile" if i % 4 == 0 else "") + (" !!" * 40 if i % 5 == 0 else "")
        rows.append((i, text, langs[i % 5], "s", f"copy {i}", i, f"r{i}", i * 2, 0.5))
    rows += [(500, rows[1][1] + " more", "en", "s", "c", 1, "r", 2, 0.5), (501, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copy string, size long, "
                                "removed_lines string, `a.b` long, others double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, rows[2][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_and_toxicity_leave_other_columns_alone(spark, tmp_path):
    awkward_tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "copy_"]
    own = {r.doc_id: tuple(r) for r in docs.collect()}
    rows = found.collect()
    assert all(tuple(r)[:-1] == own[r.doc_id] for r in rows)
    kept = {r.doc_id for r in rows}
    good = {i for i in range(400) if i % 5}
    assert 2 not in kept and 500 not in kept and len(kept & good) > 250 and len(kept - good) < 8
    toxic = queries.document_toxicity(spark, str(tmp_path))
    assert {"toxic_pt_br", "toxic_zh_tw", "toxic_en"} < set(toxic.columns)
    assert sum(r.is_toxic == (r.doc_id % 4 == 0) for r in toxic.where("doc_id < 400").collect()) > 390
