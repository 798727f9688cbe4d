"""Hard negatives for contrastive training: angular triangle filtering of inner products.

Every row stores its angles to a few reference directions. For two vectors, the angles to a
common direction bound the angle between them from both sides (triangle inequality on the
sphere). The cosines of those bounds, times both norms and widened by more than rounding can
amount to, enclose the score. Only pairs whose bounds overlap the wanted scores get their
exact integer inner product.

Anchors are taken in blocks of bounded size. Each block is sent to all tasks, which scan
their share of the rows once for the positives and once for the negatives. No rows are
shuffled, so neither a frequent label nor repeated vectors gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine.session import scratch_path, scratch_tables

#: Reference directions, and rows of the sample that they are chosen from.
DIRECTIONS, SAMPLE_ROWS = 12, 2000
#: Vector components in a block of anchors, about (16 MB).
BLOCK_VALUES = 1 << 21
#: Widening of the score bounds, as a share of the product of both norms. Angles near 0 and 180
#: degrees lose half of a double's digits; this is a hundred times their error.
SLACK = 1e-6

Found = tuple[np.ndarray, np.ndarray]  # scores and ids
NOTHING: Found = np.empty(0, np.int64), np.empty(0, np.int64)


def _matrix(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    rows = list(vectors)
    out = np.zeros((len(rows), width), dtype=np.int64)
    for row, vector in zip(out, rows, strict=True):
        row[:len(vector)] = vector
    return out


def choose_directions(vectors: list[list[int]], width: int, count: int = DIRECTIONS) -> np.ndarray:
    """Unit vectors among ``vectors`` that lie far apart, each farthest from those before it."""
    unit = _matrix([v for v in vectors if any(v)], width).astype(np.float64)
    if not len(unit):
        return unit
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _with_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add ``norm`` and ``angles``, those between the row's vector and each direction."""
    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["vector"], directions.shape[1]).astype(np.float64)
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ directions.T / np.where(norms == 0, 1, norms)[:, None]
            yield batch.assign(norm=norms, angles=list(np.arccos(cosines.clip(-1, 1))))
    return rows.mapInPandas(measure, "vec_id long, label string, vector array<long>, norm double, angles array<double>")


class _Rows:
    """Rows as arrays, and the scores of one of them with the rows of another table."""

    def __init__(self, table: pd.DataFrame, width: int, labels: pd.Index):
        self.ids, self.norms = table["vec_id"].to_numpy(), table["norm"].to_numpy()
        self.labels = labels.get_indexer(table["label"])
        self.vectors = _matrix(table["vector"], width)
        angles = np.array(table["angles"].tolist(), dtype=np.float64).reshape(len(table), -1)
        self.cos, self.sin = np.cos(angles), np.sin(angles)

    def bounds(self, i: int, rows: _Rows) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest scores that row ``i`` can have with each of ``rows``."""
        along, across = rows.cos * self.cos[i], rows.sin * self.sin[i]
        # The cosine of the angles' difference is along + across, that of their sum along - across.
        scale = rows.norms * self.norms[i]
        return (((along - across).max(axis=1, initial=-1) - SLACK) * scale - 1,
                ((along + across).min(axis=1, initial=1) + SLACK) * scale + 1)

    def scores(self, i: int, rows: _Rows, among: np.ndarray) -> np.ndarray:
        """Exact integer inner products with the rows at ``among``, held within a long's range."""
        # No partial sum exceeds the product of the norms (Cauchy and Schwarz).
        if self.norms[i] * rows.norms[among].max(initial=0) < 2**62:
            return rows.vectors[among] @ self.vectors[i]
        exact = rows.vectors[among].astype(object) @ self.vectors[i].astype(object)
        return np.array([max(-2**63 + 1, min(2**63 - 1, x)) for x in exact], dtype=np.int64)


def _best(found: Found, scores: np.ndarray, ids: np.ndarray, k: int) -> Found:
    """The ``k`` highest scores of both lists, ties to the smaller id."""
    scores, ids = np.r_[found[0], scores], np.r_[found[1], ids]
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _scan(rows: DataFrame, block: pd.DataFrame, width: int, search: Callable, k: int) -> DataFrame:
    """Best ``k`` hits over all ``rows`` for each key that ``search`` finds hits for.

    ``search(anchors, i, rows, found)`` looks for those of anchor ``i`` and keeps the best so
    far in ``found``, by anchor and positive. Returns ``anchor_id, positive_id, hits``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels = pd.Index(shared.value["label"].unique())
        anchors, found = _Rows(shared.value, width, labels), {}
        for batch in batches:
            part = _Rows(batch, width, labels)
            for i in range(len(anchors.ids)):
                search(anchors, i, part, found)
        yield pd.DataFrame(
            [(*key, [{"lost": -int(s), "vec_id": int(v)} for s, v in zip(*hits, strict=True)]) for key, hits in found.items()],
            columns=["anchor_id", "positive_id", "hits"])

    lists = rows.mapInPandas(scan, "anchor_id long, positive_id long, hits array<struct<lost:long,vec_id:long>>")
    return lists.groupBy("anchor_id", "positive_id").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits"))


def _positives(k: int) -> Callable:
    def search(anchors: _Rows, i: int, rows: _Rows, found: dict) -> None:
        key = int(anchors.ids[i]), -1
        best = found.get(key, NOTHING)
        same = np.flatnonzero((rows.labels == anchors.labels[i]) & (rows.ids != anchors.ids[i]))
        if len(best[0]) == k:
            same = same[anchors.bounds(i, rows)[1][same] >= best[0][-1]]
        if len(same):
            found[key] = _best(best, anchors.scores(i, rows, same), rows.ids[same], k)
    return search


def _negatives(k: int, windows: dict[int, list[tuple[int, int, int]]]) -> Callable:
    """Search for rows of other labels in each of an anchor's ``windows``: positive, least, greatest score."""
    def search(anchors: _Rows, i: int, rows: _Rows, found: dict) -> None:
        anchor = int(anchors.ids[i])
        least, greatest = anchors.bounds(i, rows)
        possible = np.zeros(len(rows.ids), dtype=bool)
        for positive, bottom, top in windows.get(anchor, ()):
            best = found.get((anchor, positive), NOTHING)[0]
            possible |= (greatest >= (best[-1] if len(best) == k else bottom)) & (least <= top)
        among = np.flatnonzero(possible & (rows.labels != anchors.labels[i]))
        if not len(among):
            return
        scores, ids = anchors.scores(i, rows, among), rows.ids[among]
        for positive, bottom, top in windows[anchor]:
            fits = (scores >= bottom) & (scores <= top)
            if fits.any():
                key = anchor, positive
                found[key] = _best(found.get(key, NOTHING), scores[fits], ids[fits], k)
    return search


def hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Mine rows of other labels that score nearly as high with an anchor as its positives do.

    ``rows`` has ``vec_id`` (long), ``label`` and ``vector`` (array of long); other columns are
    ignored. ``anchors`` is a condition on ``vec_id`` that chooses the anchors. Scores are
    integer inner products; higher ones come first, ties by smaller ``vec_id``. An anchor's
    positives are its first ``positives`` other rows of the same label. For each of them, the
    first ``negatives`` rows of other labels are returned whose score is between
    ``least_percent`` and ``most_percent`` of the positive's: ``anchor_id, positive_id, rank``
    (from 1), ``negative_id, positive_score, negative_score``. Positives with a score below
    zero have no such rows.

    Every row is compared; the filter leaves out only what can't be in the result. Rows with a
    null id, label or vector take no part. Of rows with the same ``vec_id``, that with the
    least label and vector counts. Vectors of different lengths are compared as if the shorter
    ended in zeros; scores beyond a long's range are held at its ends. An empty table, or one
    without anchors, gives an empty result.
    """
    spark = rows.sparkSession
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = scratch_path(spark, "hard-negatives")
    with scratch_tables(spark, "hard-negatives") as keep:
        known = keep(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "vector")
                     .dropna().groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
        width = known.agg(F.max(F.size("vector"))).first()[0] or 0
        sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE_ROWS).collect()
        measured = keep(_with_angles(known, choose_directions([r.vector for r in sample], width)))
        chosen = measured.where(anchors)
        blocks = -(-chosen.count() * width // BLOCK_VALUES)
        spark.createDataFrame([], result).write.parquet(path)
        for number in range(blocks):
            block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
            best = _scan(measured, block, width, _positives(positives), positives).collect()
            scores = [(r.anchor_id, hit.vec_id, -hit.lost) for r in best for hit in r.hits]
            windows: dict[int, list[tuple[int, int, int]]] = {}
            for anchor, positive, score in scores:
                windows.setdefault(anchor, []).append(
                    (positive, -(-least_percent * score // 100), most_percent * score // 100))
            found = _scan(measured, block, width, _negatives(negatives, windows), negatives)
            known_scores = spark.createDataFrame(scores, "anchor_id long, positive_id long, positive_score long")
            (found.join(F.broadcast(known_scores), ["anchor_id", "positive_id"])
             .select("anchor_id", "positive_id", F.posexplode("hits").alias("place", "hit"), "positive_score")
             .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("negative_id"),
                     "positive_score", (-F.col("hit.lost")).alias("negative_score"))
             .write.mode("append").parquet(path))
    return spark.read.schema(result).parquet(path)
