"""Hard negatives and clusters against brute force, on small made-up vectors with odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ondine.llm import hard_negatives as mining
from ondine.llm import queries
from ondine.llm.centroid_clusters import WIDTH, cluster_vectors, nearest, transform
from ondine.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, label int, vector array<long>"


def groups_of_vectors(rng: random.Random, n: int, width: int, spread: int) -> list[tuple]:
    centres = [[rng.randrange(-40, 41) for _ in range(width)] for _ in range(4)]
    return [(i, i % 5, [x + rng.randrange(-spread, spread + 1) for x in centres[i % 4]]) for i in range(n)]


def expected_negatives(rows: list[tuple], every: int, positives: int, negatives: int) -> list[tuple]:
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))  # the longer one's rest meets zeros
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        others = sorted((-score(vector, v), i, own) for i, own, v in rows if i != anchor)
        for minus, positive, _ in [x for x in others if x[2] == label][:positives]:
            near = [(i, -s) for s, i, own in others if own != label and -50 * minus <= -100 * s <= -95 * minus][:negatives]
            out += [(anchor, positive, k + 1, i, -minus, s) for k, (i, s) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize(("spread", "block_values"), [(3, 1 << 21), (60, 40)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread, block_values):
    monkeypatch.setattr(mining, "BLOCK_VALUES", block_values)
    rows = groups_of_vectors(random.Random(spread), 240, 6, spread)
    rows += [(300, 1, [0] * 6), (310, 1, rows[10][2]), (311, 2, rows[10][2]), (320, 3, [5, 5]), (330, 2, [9] * 8)]
    odd = [(None, 1, [1] * 6), (340, None, [1] * 6), (350, 1, None), rows[20]]
    table = spark.createDataFrame(rows + odd, ROWS).withColumn("norm", F.lit("x")).withColumn("a.b", F.lit(1))
    found = hard_negatives(table, "vec_id % 10 = 0", positives=4, negatives=3)
    expected = expected_negatives(rows, 10, 4, 3)
    assert len(expected) > 30 and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_huge_and_missing_vectors(spark):
    big = 2**61
    rows = [(0, 1, [big, big]), (1, 1, [big, 0]), (2, 2, [big // 2, 0]), (3, 2, [1, 1])]
    table = spark.createDataFrame(rows, ROWS)
    assert hard_negatives(table, "vec_id = 0").where("negative_score <= positive_score * 0.96").count() == hard_negatives(
        table, "vec_id = 0").count()
    assert hard_negatives(table.limit(0), "vec_id = 0").count() == 0
    assert hard_negatives(table, "vec_id = 99").count() == 0


def test_bounds_enclose_every_score():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2000, 2000, (300, 16))
    vectors[1], vectors[2], vectors[3] = vectors[0], -vectors[0], 0
    axes = mining.choose_directions(vectors[:50].tolist(), 16)
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    rows = mining.pd.DataFrame({"vec_id": range(300), "label": ["a"] * 300, "vector": list(vectors),
                                "norm": np.linalg.norm(vectors, axis=1), "angles": list(np.arccos((unit @ axes.T).clip(-1, 1)))})
    packed = mining._Rows(rows, 16, mining.pd.Index(["a"]))
    for i in range(300):
        least, greatest = packed.bounds(i, packed)
        scores = vectors @ vectors[i]
        assert (least <= scores).all() and (scores <= greatest).all()


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> dict:
    rows = [(i, v) for i, v in rows if i is not None and v is not None and len(v) == WIDTH and None not in v]
    first = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]
    centres = [v for _, v in first]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres)) for i, v in rows}
    for _ in range(rounds):
        own = assigned()
        for k in range(len(centres)):
            members = [v for i, v in rows if own[i][1] == k]
            if members:
                centres[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    own = assigned()
    total = sum(d for d, _ in own.values())
    return {i: (k, d, sum(x for x, y in own.values() if y == k), total, centres[k]) for i, (d, k) in own.items()}


def test_clusters_match_brute_force(spark):
    rng = random.Random(13)
    rows = [(i, v) for i, _, v in groups_of_vectors(rng, 260, WIDTH, 9)]
    rows += [(400 + i, rows[0][1]) for i in range(40)] + [(500, [0] * WIDTH), (501, [-7] * WIDTH)]
    odd = [(600, None), (601, [1] * 63), (602, [1] * 63 + [None]), (None, [1] * WIDTH), (603, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("cluster", F.lit("x"))
    found = {r[0]: tuple(r[1:]) for r in cluster_vectors(table, clusters=7, rounds=3).collect()}
    assert found == plain_clusters(rows + odd, 7, 3)
    few = cluster_vectors(table.where("vec_id < 3"), clusters=7)
    assert [r.distance for r in few.collect()] == [0, 0, 0]
    assert cluster_vectors(table.limit(0)).count() == 0


def test_nearest_is_exact_with_ties_and_huge_components():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (500, WIDTH))
    centres = np.r_[vectors[:5], vectors[:5], rng.integers(-3, 4, (6, WIDTH))]
    distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    found, least = nearest(vectors, centres)
    assert (found == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
    found, least = nearest(vectors * 2**50, centres * 2**50)
    assert (found == distances.argmin(axis=1)).all() and least[9] == int(distances[9].min()) * 2**100
    spectrum = transform(vectors)
    assert ((spectrum**2).sum(axis=1) == WIDTH * (vectors**2).sum(axis=1)).all() and (spectrum[:, 0] == vectors.sum(axis=1)).all()


def test_vector_queries_round_down_and_skip_broken_vectors(spark, tmp_path):
    rng = random.Random(14)
    good = [(i, [rng.uniform(-1, 1) for _ in range(WIDTH)], i % 3) for i in range(120)]
    broken = [(200, [float("nan")] * WIDTH, 1), (201, [float("inf")] * WIDTH, 1), (202, None, 1), (203, [None] * WIDTH, 1)]
    spark.createDataFrame(good + broken, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v, _ in good]
    expected = {i: (k, d, of, total, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                for i, (k, d, of, total, c) in plain_clusters(whole, 16, 3).items()}
    assert {r[0]: tuple(r[1:]) for r in queries.vector_clusters(spark, str(tmp_path)).collect()} == expected
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, [int(np.floor(256 * x)) for x in v]) for i, v, label in good]
    assert sorted(map(tuple, queries.mined_negatives(spark, str(tmp_path)).collect())) == expected_negatives(rows, 50, 5, 3)
