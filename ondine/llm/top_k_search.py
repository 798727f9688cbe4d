"""Exact top-k search by inner product: tiled matrix products and merged top lists.

Queries are packed into blocks and all vectors into tiles of bounded size. A task multiplies
each tile with a block, keeps the best of each query so far, and hands on one short list per
query. The lists are merged in two steps, so no task receives those of all tiles at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a tile and queries in a block, at most.
TILE_ROWS, BLOCK_ROWS = 4096, 4096
#: Tiles that one task multiplies with a block, about.
TASK_TILES = 16
#: First-step merges per query.
MERGE_FANOUT = 16


def _matrix(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    rows = list(vectors)
    out = np.zeros((len(rows), width), dtype=np.int64)
    for row, vector in zip(out, rows, strict=True):
        row[:len(vector)] = vector
    return out


def _scores(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point only where that is exact too."""
    largest = [int(np.abs(x).max(initial=0)) for x in (queries, tile)]
    bound = largest[0] * largest[1] * max(queries.shape[1], 1)
    if bound < 2**53:
        return (queries.astype(np.float64) @ tile.T.astype(np.float64)).astype(np.int64)
    if bound < 2**63:
        return queries @ tile.T
    exact = queries.astype(object) @ tile.T.astype(object)
    return np.clip(exact, -2**63, 2**63 - 1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _search(k: int) -> Callable:
    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        queries: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, ids, vectors, query_ids, query_vectors in batch.itertuples(index=False):
                if block not in queries:
                    width = max(map(len, query_vectors))
                    queries[block] = np.asarray(query_ids), _matrix(query_vectors, width)
                    best[block] = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)
                own, matrix = queries[block]
                width = max(matrix.shape[1], *map(len, vectors))
                wide = np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
                ids = np.asarray(ids)
                for i, row in enumerate(_scores(wide, _matrix(vectors, width))):
                    other = ids != own[i]
                    found = (np.r_[best[block][i][0], row[other]], np.r_[best[block][i][1], ids[other]])
                    top = _best(*found, k)
                    best[block][i] = found[0][top], found[1][top]
        for block, (own, _) in queries.items():
            yield pd.DataFrame({"query_id": own, "top": [
                [{"lost": -int(s), "vec_id": int(v)} for s, v in zip(*top, strict=True)] for top in best[block]]})
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` highest integer inner products among all ``vectors`` but its own.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); other columns are
    ignored. Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` others gets them all. Vectors of different
    lengths are compared as if the shorter ended in zeros; scores beyond a long's range are
    held at its ends. Rows with a null id or vector take no part, and exact copies of a row
    count once. Empty tables give an empty result.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector").where("vec_id is not null and vector is not null").distinct()

    vectors, queries = clean(vectors), clean(queries)
    blocks = max(1, -(-2 * queries.count() // BLOCK_ROWS))
    tiles = max(1, -(-2 * vectors.count() // TILE_ROWS))

    def packed(df: DataFrame, parts: int, key: str) -> DataFrame:
        return df.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(key)).agg(
            F.collect_list("vec_id").alias(f"{key}_ids"), F.collect_list("vector").alias(f"{key}_vectors"))

    # Every tile meets every block: the query set against all rows, in blocks. The tiles are
    # dealt to groups, each with its own copy of the blocks, so that a block isn't one task's work.
    groups = -(-tiles // TASK_TILES)
    work = (packed(vectors, tiles, "tile").withColumn("group", F.col("tile") % groups)
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
            .join(packed(queries, blocks, "block").withColumn(
                "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))), ["block", "group"])
            .select("block", "tile_ids", "tile_vectors", "block_ids", "block_vectors"))
    lists = work.mapInPandas(_search(k), "query_id long, top array<struct<lost:long,vec_id:long>>")

    def merged(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top"))

    tree = merged(lists.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_FANOUT))), "query_id", "part")
    return (merged(tree, "query_id").select("query_id", F.posexplode("top").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.lost")).alias("score")))
