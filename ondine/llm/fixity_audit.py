"""Compare replicas of web archives by Merkle trees and locate the records that differ.

Each record is hashed. The hashes of one offset range form a node, whose hash covers them in
order; ``FANOUT`` neighbouring ranges form the next node, up to one root per archive. Archives
with equal roots are equal; in the others only the branches that differ are followed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine.session import keep_table, scratch_tables

#: Bytes in the lowest offset ranges, and ranges below each higher node.
RANGE_BYTES, FANOUT = 1 << 16, 16


def _leaves(records: DataFrame) -> DataFrame:
    """One row per record place: ``archive, place`` and the hash of what lies there."""
    record = F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null"))
    return (records.select("archive", F.col("offset").alias("place"), "record_id", record.alias("hash"))
            .groupBy("archive", "place").agg(F.array_join(F.sort_array(F.collect_set("hash")), " ").alias("hash"),
                                             F.min("record_id").alias("record_id")))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    below = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "hash"))), lambda x: F.concat_ws(
        ":", x["place"].cast("string"), x["hash"])), " ")
    return nodes.groupBy("archive", F.expr(f"place div {width}").alias("place")).agg(F.sha2(below, 256).alias("hash"))


def _unequal(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places of either replica whose hashes differ or that one of them lacks."""
    on = F.expr("l.archive <=> r.archive and l.place <=> r.place")
    return (left.alias("l").join(right.alias("r"), on, "full").where("not (l.hash <=> r.hash)")
            .select(F.coalesce("l.archive", "r.archive").alias("archive"),
                    F.coalesce("l.place", "r.place").alias("place"),
                    F.col("l.hash").alias("left_hash"), F.col("r.hash").alias("right_hash"),
                    *([F.coalesce("l.record_id", "r.record_id").alias("record_id")]
                      if "record_id" in left.columns else [])))


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Locate the records in which two replicas of the same archives differ.

    Both tables have ``archive, offset`` (bytes from the archive's start), ``record_id`` and
    ``record`` (binary or text); other columns are ignored. Returns ``archive, offset,
    record_id, problem``: ``altered``, ``missing`` (only in ``left``) or ``extra`` (only in
    ``right``). Repeated rows count once. Null archives, offsets and records are compared like
    values. An empty replica lacks every record.
    """
    with scratch_tables(left.sparkSession, "fixity") as keep:
        trees = [[keep(_leaves(x))] for x in (left, right)]
        last = max(tree[0].agg(F.max("place")).first()[0] or 0 for tree in trees)
        widths, last = [RANGE_BYTES], last // RANGE_BYTES
        while last:  # up to one root per archive
            widths.append(FANOUT)
            last //= FANOUT
        for tree in trees:
            for width in widths:
                tree.append(_parents(tree[-1], width))
        unequal = _unequal(trees[0][-1], trees[1][-1])
        for depth in range(len(widths) - 1, -1, -1):
            unequal = keep(unequal.select("archive", "place"))
            up = F.expr(f"n.archive <=> u.archive and n.place div {widths[depth]} <=> u.place")
            unequal = _unequal(*[tree[depth].alias("n").join(unequal.alias("u"), up, "left_semi") for tree in trees])
        problem = (F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "extra")
                   .otherwise("altered"))
        return keep_table(unequal.select("archive", F.col("place").alias("offset"), "record_id",
                                             problem.alias("problem")), "fixity")
