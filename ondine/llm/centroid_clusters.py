"""Cluster integer vectors around centroids: exact nearest-centroid search in transformed space.

The Walsh-Hadamard transform of a vector of 64 integers is exact in integers, and turns
squared distances into 64 times as much. Its first coefficients carry sums over large parts of
the vector. So differences are added up from coarse to fine, and a centroid is given up as
soon as its sum so far exceeds the full distance of another one. What remains is finished over
all 64 coefficients, which gives the exact distance, ties included.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine.session import keep_table, scratch_tables

#: Components of a vector.
WIDTH = 64
#: Coefficients after which hopeless centroids are given up.
STEPS = (4, 12, 28, WIDTH)
#: Components up to this size can't overflow a long in any step.
SAFE = 1 << 20
#: Rows that are compared at once, and the greatest value of a long.
PART_ROWS, LONGEST = 4096, 2**63 - 1


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of every row, those of fewest sign changes first."""
    out = vectors
    half = 1
    while half < WIDTH:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(out), WIDTH)
        half *= 2
    return out[:, COARSE_FIRST]


def _sign_changes() -> np.ndarray:
    """Order of the transform's rows by how often their signs change."""
    signs = np.array([[(-1) ** (i & j).bit_count() for j in range(WIDTH)] for i in range(WIDTH)])
    return np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")


COARSE_FIRST = _sign_changes()


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, ties to the smaller number, and its squared distance."""
    large = max(int(np.abs(x).max(initial=0)) for x in (vectors, centroids)) > SAFE
    points, centres = (transform(x.astype(object if large else np.int64)) for x in (vectors, centroids))

    def added(rows: np.ndarray, among: np.ndarray, start: int, end: int) -> np.ndarray:
        return ((points[rows, start:end] - centres[among, start:end]) ** 2).sum(axis=1)

    row, centre = (x.ravel() for x in np.indices((len(points), len(centres))))
    sums = added(row, centre, 0, STEPS[0])
    # The centroid that looks best so far is finished first: its distance is the one to beat.
    to_beat = added(np.arange(len(points)), sums.reshape(len(points), len(centres)).argmin(axis=1), 0, WIDTH)
    for start, end in zip(STEPS, STEPS[1:]):
        hopeful = sums <= to_beat[row]
        row, centre, sums = row[hopeful], centre[hopeful], sums[hopeful]
        sums = sums + added(row, centre, start, end)
    finished = np.repeat(to_beat[:, None] + 1, len(centres), axis=1)
    finished[row, centre] = sums
    best = finished.argmin(axis=1)
    return best, finished[np.arange(len(points)), best] // WIDTH


def _parts(batches: Iterable[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, nearest centroids and distances of a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), PART_ROWS):
            part = batch.iloc[start:start + PART_ROWS]
            vectors = np.stack(part["vector"].to_list())
            yield part["vec_id"], vectors, *nearest(vectors, centroids)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floored means of their vectors; those without vectors stay."""
    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, dtype=object)
        for _, part, found, _ in _parts(batches, centroids):
            for number in np.unique(found):
                own = part[found == number]
                counts[number] += len(own)
                sums[number] += own.sum(axis=0, dtype=np.int64 if np.abs(own).max() <= SAFE else object)
        yield pd.DataFrame({"cluster": np.arange(len(centroids)), "size": counts, "sums": [list(map(Decimal, map(int, s))) for s in sums]})

    totals = (vectors.mapInPandas(add_up, "cluster int, size long, sums array<decimal(38,0)>")
              .groupBy("cluster").agg(F.sum("size").alias("size"), *[F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(WIDTH)]))
    moved = centroids.copy()
    for row in totals.where("size > 0").collect():
        moved[row["cluster"]] = [int(total) // row["size"] for total in row[2:]]
    return moved


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every vector of 64 integers to one of ``clusters`` centroids.

    ``rows`` has ``vec_id`` and ``vector`` (array of long); other columns are ignored. The
    first centroids are the vectors whose SHA-256 of ``<seed>:<vec_id>`` is least. In each of
    ``rounds`` rounds all vectors go to their nearest centroid (squared Euclidean distance,
    ties to the smaller number), and each centroid moves to the floor of its vectors' mean.
    Returns, after a last assignment, ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all rows)
    and ``centroid``.

    Repeated rows count each. Rows with a null id, and vectors that are null, hold nulls or
    haven't 64 components, take no part. With fewer vectors than ``clusters``, each is a first
    centroid. Sums and distances beyond a long's range are held at its end. An empty table
    gives an empty result. Only centroids and sums per cluster reach the driver.
    """
    spark = rows.sparkSession
    with scratch_tables(spark, "clusters") as keep:
        vectors = keep(rows.select("vec_id", "vector").where(
            (F.size("vector") == WIDTH) & F.forall("vector", lambda x: x.isNotNull()) & F.col("vec_id").isNotNull()))
        chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
        first = vectors.orderBy(chosen, "vec_id", "vector").limit(clusters).collect()
        centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, WIDTH)
        for _ in range(rounds if first else 0):
            centroids = _moved(vectors, centroids)

        def assign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for ids, _, found, distances in _parts(batches, centroids):
                yield pd.DataFrame({"vec_id": ids, "cluster": found, "distance": np.minimum(distances, LONGEST).astype(np.int64)})

        id_type = vectors.schema["vec_id"].dataType.simpleString()
        assigned = keep_table(vectors.mapInPandas(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    summary = [(i, min(total, LONGEST), min(sum(inertia.values()), LONGEST), centroids[i].tolist()) for i, total in inertia.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(
        summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
