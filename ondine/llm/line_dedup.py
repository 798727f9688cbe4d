"""Remove passages of several lines that repeat across documents.

Texts are cut into chunks of lines by their content alone, so that a passage gives the same
chunks wherever it stands. A rolling hash over the hashes of neighbouring lines chooses the
boundaries in two ways: where its value says so, which keeps chunks short, and where the
documents that share it change, which is where a shared passage begins or ends. So passages
of any length from two lines are chunks of their own. Chunks that occur more than once are
compared byte for byte, and all but the first are removed. Everything runs in Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.llm.fields import fields
from ondine.session import keep_table, scratch_tables

#: One in so many values of the rolling hash is a boundary.
CHUNK_LINES = 32


def _let(value: F.Column, body: Callable[[F.Column], F.Column]) -> F.Column:
    """``body(value)``, with ``value`` computed once, also where lambdas in ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def _pairs(lines: F.Column) -> F.Column:
    """Neighbouring lines as structs ``start``, ``end`` (places from 1), ``hash`` and ``next_hash``."""
    worded = F.filter(F.transform(lines, lambda line, i: F.struct(
        (i + 1).alias("place"), F.xxhash64(line).alias("hash"), line.rlike(r"\S").alias("worded"))), lambda x: x["worded"])
    pairs = _let(worded, lambda all_lines: F.zip_with(
        all_lines, F.slice(all_lines, 2, F.size(all_lines)), lambda a, b: F.struct(
            a["place"].alias("start"), b["place"].alias("end"), a["hash"].alias("hash"), b["hash"].alias("next_hash"))))
    return F.filter(pairs, lambda pair: pair["end"].isNotNull())


def _places(pairs: str) -> F.Column:
    """The distinct places that an array of ``start, end`` covers."""
    return F.array_distinct(F.flatten(F.transform(pairs, lambda p: F.sequence(p["start"], p["end"]))))


def _chunks(pairs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Cut the parts of texts that other texts share into chunks.

    ``pairs`` are neighbouring lines. Returns ``row_key, doc_id, start, end`` (places of lines)
    and ``chunk``, a hash of the lines' hashes.
    """
    pair = ["hash", "next_hash"]
    # Two pairs with the same number and sum of rows occur in the same documents.
    shared = keep(pairs.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("times"), F.sum(F.pmod(F.xxhash64("row_key"), F.lit(1 << 31))).alias("rows")).where("times > 1"))
    by_row = Window.partitionBy("row_key").orderBy("start")
    before = F.lag(F.struct("end", "times", "rows", *pair)).over(by_row)
    begins = (before.isNull() | (before["end"] != F.col("start")) | (before["times"] != F.col("times"))
              | (before["rows"] != F.col("rows"))
              | ((F.pmod(F.xxhash64(*pair), F.lit(CHUNK_LINES)) == 0) & (F.struct(before["hash"], before["next_hash"]) != F.struct(*pair))))
    return (pairs.join(shared, pair).withColumn("begins", begins.cast("int"))
            .withColumn("number", F.sum("begins").over(by_row))
            .groupBy("row_key", "doc_id", "number").agg(
                F.min("start").alias("start"), F.max("end").alias("end"),
                F.sort_array(F.collect_list(F.struct("start", *pair))).alias("pairs"))
            .select("row_key", "doc_id", "start", "end", F.xxhash64("pairs.hash", F.element_at("pairs", -1)["next_hash"]).alias("chunk")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop every passage of two or more lines that occurred before from ``text``.

    All columns and rows stay. Occurrences are in order of ``doc_id`` and place in the text.
    Adds ``removed_lines`` (long). Lines end in a line feed. The first occurrence of every
    chunk stays whole, also where it overlaps a copy of another one. So nothing is lost, but of
    a long passage, a part that an earlier document has by itself stays there only. Single
    repeated lines stay, as do lines that only share a hash. Blank lines are spacing: they don't count as
    lines of a passage, and go with one that they lie in. Null and empty texts stay as they are.
    Exact copies of a row count as one document and keep the same lines. A column of ``docs``
    that is called ``removed_lines`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "removed_lines"]
    packed = docs.select(F.struct(*fields(kept)).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    lines = F.split("doc.text", "\n", -1)
    with scratch_tables(docs.sparkSession, "line-chunks") as keep:
        pairs = keep(packed.where(F.contains("doc.text", F.lit("\n")))
                     .select("row_key", F.col("doc.doc_id").alias("doc_id"), F.inline(_pairs(lines))).distinct())
        chunks = keep(_chunks(pairs, keep))
        place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "start", "end")
        first = keep(chunks.groupBy("chunk").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .where("first < last").select("chunk", "first"))
        copies = keep(chunks.join(first, "chunk").where(place != F.col("first")).select("row_key", "start", "end", "chunk"))
        stays = first.select("first.row_key", "first.start", "first.end", "chunk")

        # One text per chunk, or else the hash proves nothing and its lines stay.
        per_row = copies.unionByName(stays).groupBy("row_key").agg(
            F.collect_set(F.struct("start", "end", "chunk")).alias("chunks"))

        def text_of(chunk: F.Column, all_lines: F.Column) -> F.Column:
            own = F.slice(all_lines, chunk["start"], chunk["end"] - chunk["start"] + 1)
            return F.struct(chunk["chunk"].alias("chunk"), F.array_join(F.filter(own, lambda line: line.rlike(r"\S")), "\n").alias("text"))

        # Texts are shuffled by row, however few chunks there are: the cost stays in proportion.
        texts = (packed.hint("merge").join(per_row, "row_key")
                 .select(F.inline(_let(lines, lambda x: F.transform("chunks", lambda chunk: text_of(chunk, x))))).distinct())
        unclear = texts.groupBy("chunk").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("chunk")

        ranges = [F.collect_set(F.when(F.col("copy") == copy, F.struct("start", "end"))).alias(name)
                  for copy, name in ((True, "copies"), (False, "stays"))]
        gone = keep_table(
            copies.join(unclear, "chunk", "left_anti").withColumn("copy", F.lit(True))
            .unionByName(stays.withColumn("copy", F.lit(False))).groupBy("row_key").agg(*ranges).where(F.size("copies") > 0)
            .select("row_key", F.array_except(_places("copies"), _places("stays")).alias("gone")), "line-chunks")

    rest = _let(lines, lambda x: F.transform(
        F.array_except(F.sequence(F.lit(1), F.size(x)), F.col("gone")), lambda i: F.get(x, i - 1)))
    return (packed.hint("merge").join(gone, "row_key", "left")
            .select(*[F.when(F.coalesce(F.size("gone"), F.lit(0)) == 0, F.col("doc.text")).otherwise(F.array_join(rest, "\n"))
                      .alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in kept],
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("removed_lines")))
