"""Leaks against plain edit distances; all texts are made up."""

from __future__ import annotations

import random
import time

import pandas as pd
import pytest

from ondine.llm import decontamination as D


def parts_of(text: str) -> list[str]:
    if len(text) <= D.PART_CHARS:
        return [text]
    begins = {*range(0, len(text) - D.PART_CHARS + 1, D.PART_STEP), len(text) - D.PART_CHARS}
    return [text[b:b + D.PART_CHARS] for b in sorted(begins)]


def fewest_edits(passage: str, text: str) -> int:
    """Edits between ``passage`` and the piece of ``text`` that is most like it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[j - 1] + 1))
    return min(row)


def edited(rng: random.Random, text: str, edits: int) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at:at + rng.randrange(2)] = rng.choice(["", "z", "zz"][:2])
    return "".join(letters)


@pytest.mark.parametrize("letters", ["abcdefghijklmnop ", "ab "])
def test_leaks_equal_edit_distances(letters):
    rng = random.Random(len(letters))

    def text(n: int) -> str:
        return "".join(rng.choices(letters, k=n))
    for size in [12, 15, 19, 20, 21, 23, 24, 39, 40, 59, 60, 120, 199, 200, 201, 210, 300, 420, 900]:
        item = "x" + text(size - 2) + "x"
        index = D.index_passages(pd.DataFrame([(5, p) for p in parts_of(item)], columns=["item_id", "part"]))
        share = item[:int(size * rng.choice([0.6, 0.8, 1]))]
        docs = [text(40) + edited(rng, part, n) + text(rng.choice([0, 30]))
                for part in (item, share) for n in (0, 1, int(size * 0.05), int(size * 0.05) + 2, size // 8)]
        for doc, leaks in zip(docs, D.find_in(docs, index), strict=True):
            expected = any(fewest_edits(p, doc) <= int(len(p) * D.EDIT_RATE) for p in parts_of(item))
            assert bool(leaks) == expected, (size, doc)


@pytest.mark.parametrize("size", [398, 400, 402, 404])
def test_a_copied_stretch_counts_whatever_the_length_of_its_source(size):
    rng = random.Random(size)
    item = "".join(rng.choices("abcdefgh ", k=size))
    index = D.index_passages(pd.DataFrame([(1, p) for p in parts_of(item)], columns=["item_id", "part"]))
    (leak,), none = D.find_in(["before " + item[:310] + " after", item[:150]], index)
    assert leak[:2] == (1, 7) and leak[2] >= 307 and not none


def test_repeated_characters_take_little_time_and_memory():
    items = pd.DataFrame([(1, "-" * 200), (2, "=-" * 100)], columns=["item_id", "part"])
    start = time.monotonic()
    found = D.find_in(["-" * 50_000, "=-" * 25_000, "-" * 190], D.index_passages(items))
    assert [[(x[0], x[1] <= 10, x[3]) for x in leaks] for leaks in found[:2]] == [[(1, True, 0)], [(2, True, 0)]]
    assert [x[0] for x in found[2]] == [1] and time.monotonic() - start < 30


def test_blocks_of_the_benchmark_find_what_one_does(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, "".join(rng.choices("abcdefgh ", k=rng.choice([30, 250, 700])))) for i in range(12)]
    docs = [(i, f"so {text} and", "kept", 1) for i, text in items] + [(50, None, None, 2), (51, "", None, 3), (52, "clean " * 90, None, 4)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, `a.b` string, LEAKS int")
    benchmark = spark.createDataFrame([*items, items[0], (None, "no id " * 9), (99, None), (98, "so")], "item_id long, text string")

    def found():
        rows = D.with_leaks(docs, benchmark)
        assert rows.columns == ["doc_id", "text", "a.b", "leaks"]
        return sorted((r.doc_id, r["a.b"], [tuple(x) for x in sorted(r.leaks)]) for r in rows.collect())
    whole = found()
    assert [[x[0] for x in leaks] for _, _, leaks in whole] == [[i] for i, _ in items] + [[]] * 3
    monkeypatch.setattr(D, "BLOCK_CHARS", 1500)
    assert found() == whole
    assert D.with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
    assert D.with_leaks(docs.limit(0), benchmark).count() == 0
