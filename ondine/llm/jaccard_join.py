"""Exact similarity join on word n-grams (Jaccard), by vertical partitioning.

The 64-bit hash order of the n-grams is the global order. It is cut into fragments, so
each document's set falls into one piece per fragment:

* Candidates: two sets at or over the threshold differ in at most ``d`` n-grams (``d``
  follows from the smaller set's size). Cut into more than ``d`` fragments, they agree in
  at least one whole piece. So each document marks its pieces with a hash, and only
  documents with a common mark can link. Nothing is missed.
* Overlaps: a candidate pair's common n-grams are counted fragment by fragment and summed.

Documents with equal sets are one class from the start. Groups of near copies are first
tested against one pivot per mark; the components found so are then compared with each
other only, so a large group isn't expanded into all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine.llm.hashing import mix, runs, shingle_sets
from ondine.operators.graph import connected_components
from ondine.session import keep_table, scratch_tables

#: 64-bit words of the parity sketch that candidates are compared by first.
SKETCH_WORDS = 8
#: Least bits per n-gram in the fine sketch, whose length grows with the set.
FINE_BITS = 2
#: Vertical fragments in which the overlaps of a pair are counted.
OVERLAP_FRAGMENTS = 4
#: Of a set's marks, so many of the least travel with it, to compare a pair under one of them only.
LEAST_MARKS = 8


def _differences(size: int, percent: int) -> int:
    """Most n-grams in which a set of ``size`` and a larger one over the threshold differ."""
    return (100 - percent) * size // percent


def _size_classes(size: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Classes in which a set takes part: class number, its fragments, most differences.

    A pair belongs to the class of its smaller set; classes double in size. A set just
    over a class's upper end can still be the larger partner there.
    """
    if percent >= 100:
        return
    low = -(-percent // (100 - percent))  # smaller sets link only when equal
    if size < low:
        return
    own = (size // low).bit_length() - 1
    for number in (own - 1, own):
        top = low * 2 ** (number + 1) - 1
        if number >= 0 and size * percent <= 100 * top:
            most = _differences(min(size, top), percent)
            yield number, _differences(top, percent) + 2, most


def _marks(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's pieces, enough that every partner shares one of them."""
    found = []
    for number, fragments, most in _size_classes(len(grams), percent):
        piece = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
        sums = np.add.reduceat(mix(grams), starts)
        found.append(mix(sums + piece[starts] * np.uint64(2**32) + np.uint64(number)))
        if len(starts) <= most:
            # Every piece that isn't empty may differ from a partner's. The partner's set is
            # then of this kind too, and the two share one of their first n-grams.
            prefix = len(grams) - -(-percent * len(grams) // 100) + 1
            found.append(grams[:prefix])
    return np.unique(np.concatenate(found)) if found else grams[:0]


def _sketch(grams: np.ndarray, n_words: int = SKETCH_WORDS) -> np.ndarray:
    """For each of 64 * n_words bits, whether an odd number of n-grams falls on it.

    Two sets' sketches differ in no more bits than the sets differ in n-grams.
    """
    odd = np.bincount((grams % np.uint64(64 * n_words)).astype(np.int64), minlength=64 * n_words) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fine_sketch(grams: np.ndarray) -> np.ndarray:
    """A sketch with at least FINE_BITS bits per n-gram; its length is a power of two."""
    return _sketch(grams, 1 << (FINE_BITS * len(grams) // 64).bit_length())


def _summaries(n_words: int, percent: int) -> Callable:
    def summarise(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = set()  # of equal sets in a task, only the first brings its marks along
        for batch in batches:
            at = 0
            for texts in runs(batch["text"]):
                rows = []
                for grams in shingle_sets(texts, n_words):
                    key = int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "big", signed=True)
                    marks = None if key in marked else _marks(grams, percent).view(np.int64)
                    marked.add(key)
                    rows.append((len(grams), key, _sketch(grams), _fine_sketch(grams), marks))
                ids = batch[["doc_id", "text_key", "row_key"]].iloc[at:at + len(texts)]
                at += len(texts)
                made = pd.DataFrame(rows, columns=["n_shingles", "set_key", "sketch", "fine", "marks"])
                yield pd.concat([ids.reset_index(drop=True), made], axis=1)
    return summarise


def _fragments(n_words: int) -> Callable:
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in runs(batch["text"]):
                rows = []
                for grams in shingle_sets(texts, n_words):
                    key = hashlib.blake2b(grams.tobytes(), digest_size=8).digest()
                    ends = np.searchsorted(grams, [np.uint64(2**64 // OVERLAP_FRAGMENTS * k)
                                                   for k in range(1, OVERLAP_FRAGMENTS)])
                    rows += [(int.from_bytes(key, "big", signed=True), k, piece.view(np.int64))
                             for k, piece in enumerate(np.split(grams, ends))]
                yield pd.DataFrame(rows, columns=["set_key", "fragment", "grams"])
    return cut


def _fine_differences(x: str, y: str) -> F.Column:
    """Bits in which two fine sketches differ, the longer one folded to the other's length."""
    length = F.least(F.size(x), F.size(y))

    def word(sketch: str, i: F.Column) -> F.Column:
        return F.get(sketch, i).bitwiseXOR(F.coalesce(F.get(sketch, i + length), F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0),
                       lambda n, i: n + F.bit_count(word(x, i).bitwiseXOR(word(y, i))))


def _alike(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Drop ``pairs`` whose fine sketches rule a link out.

    Long sets fill the short sketch, so that it can't tell them apart; this one can, and is
    far smaller than the n-grams.
    """
    def fine(end: str) -> DataFrame:
        return known.select(F.col("set_key").alias(end), F.col("fine").alias(f"{end}_fine"))
    return pairs.join(fine("a"), "a").join(fine("b"), "b").where(
        _fine_differences("a_fine", "b_fine") * (100 + percent)
        <= (100 - percent) * (F.col("a_size") + F.col("b_size"))).drop("a_fine", "b_fine")


def _linked(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, a_size, b_size, a_row, b_row) whose sets link.

    Each set's text is read from one row, however many copies of it there are.
    """
    wanted = pairs.select(F.explode(F.array("a_row", "b_row")).alias("row_key")).distinct()
    pieces = (texts.hint("merge").join(wanted, "row_key", "left_semi").select("text").distinct()
              .mapInPandas(_fragments(n_words), "set_key long, fragment int, grams array<long>")
              .dropDuplicates(["set_key", "fragment"]))
    overlap = (pairs.select("a", "b", "a_size", "b_size")
               .join(pieces.select(F.col("set_key").alias("a"), "fragment",
                                   F.col("grams").alias("a_grams")), "a")
               .join(pieces.select(F.col("set_key").alias("b"), "fragment",
                                   F.col("grams").alias("b_grams")), ["b", "fragment"])
               .groupBy("a", "b", "a_size", "b_size")
               .agg(F.sum(F.size(F.array_intersect("a_grams", "b_grams"))).alias("common")))
    union = F.col("a_size") + F.col("b_size") - F.col("common")
    return overlap.where(100 * F.col("common") >= percent * union).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))


def _may_link(percent: int) -> F.Column:
    """Whether sizes and sketches of x and y allow a link; false only where there is none.

    With a similarity of p, sets differ in at most (1 - p) / (1 + p) of both sizes' sum.
    """
    small, large = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    unlike = sum(F.bit_count(F.col(f"x.sketch{i}").bitwiseXOR(F.col(f"y.sketch{i}"))) for i in range(SKETCH_WORDS))
    return (100 * small >= percent * large) & (unlike * (100 + percent) <= (100 - percent) * (small + large))


def _in_several(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Those of ``rows`` whose ``group`` has different values of ``value``.

    Groups are aggregated before they are shuffled, and large ones can be split in the join.
    """
    mixed = (rows.groupBy(group).agg(F.min(value).alias("least"), F.max(value).alias("most"))
             .where("least < most").select(group))
    return rows.join(mixed, group, "left_semi")


def _under_one_mark() -> F.Column:
    """Whether x and y, which meet under each of their common marks, count under this one.

    They do under the least common one of those that travel with them. Without any, which is
    rare in sets that are alike, they count under all common marks.
    """
    common = F.array_min(F.array_intersect("x.least_marks", "y.least_marks"))
    return F.coalesce(common == F.col("x.mark"), F.lit(True))


def _grouped(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Every row's ``doc_id, text_key, n_shingles`` and the ``label`` of its component."""
    with scratch_tables(docs.sparkSession, "near-copies") as keep:
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.xxhash64("text").alias("text_key")).withColumn("row_key", F.xxhash64("doc_id", "text_key"))
        with scratch_tables(docs.sparkSession, "near-copies") as keep_marks:
            marked = keep_marks(texts.mapInPandas(
                _summaries(n_words, percent), "doc_id long, text_key long, row_key long, n_shingles long, "
                "set_key long, sketch array<long>, fine array<long>, marks array<long>"))
            summaries = keep(marked.drop("marks"))
            shared = keep(_in_several(marked.select("set_key", F.explode("marks").alias("mark")), "mark", "set_key").distinct())
        known = keep(summaries.where("n_shingles > 0").select(
            "set_key", "row_key", F.col("n_shingles").alias("size"), "fine",
            *[F.col("sketch")[i].alias(f"sketch{i}") for i in range(SKETCH_WORDS)]).dropDuplicates(["set_key"]))
        brief = known.drop("fine")

        def tested(pairs: DataFrame) -> DataFrame:
            """Links among pairs of rows x and y of ``known``."""
            return keep(_linked(keep(_alike(pairs.select(*[
                F.col(f"{side}.{c}").alias(name) for side, end in (("x", "a"), ("y", "b"))
                for c, name in (("set_key", end), ("size", f"{end}_size"), ("row_key", f"{end}_row"))])
                .distinct(), known, percent)), texts, n_words, percent))

        def components(links: DataFrame) -> DataFrame:
            nodes = links.select(F.explode(F.array("src", "dst")).alias("set_key")).distinct()
            return connected_components(nodes.withColumnRenamed("set_key", "node"), links).withColumnRenamed(
                "node", "set_key")

        # First each document meets one pivot only, that with which it shares most marks; so a
        # group's n-grams travel about once. The second round takes the marks whose documents
        # are still apart. There each mark has a pivot of its own, so that large groups connect.
        links, apart = None, shared.withColumn("label", F.col("set_key"))
        for order in (F.xxhash64("set_key"), F.xxhash64("set_key", "mark")):
            pivots = apart.groupBy("mark").agg(F.min_by(F.struct("set_key", "label"), order).alias("pivot"))
            near = (apart.join(pivots, "mark").where("label <> pivot.label")
                    .groupBy(F.least("set_key", "pivot.set_key").alias("a"), F.greatest("set_key", "pivot.set_key").alias("b"))
                    .agg(F.count("mark").alias("common_marks"), F.max("set_key").alias("member"))
                    .join(brief.alias("x"), F.expr("a = x.set_key"))
                    .join(brief.alias("y"), F.expr("b = y.set_key") & _may_link(percent)))
            if links is None:
                near = near.groupBy("member").agg(F.max_by(
                    F.struct(F.struct("x.*").alias("x"), F.struct("y.*").alias("y")),
                    F.struct("common_marks", "a", "b")).alias("best")).select("best.*")
            found = tested(near)
            links = found if links is None else links.unionByName(found)
            labelled = keep(shared.join(components(links), "set_key", "left")
                            .select("mark", F.coalesce("label", "set_key").alias("label"), "set_key"))
            apart = keep(_in_several(labelled, "mark", "label"))

        # What is left: documents with a common mark in different components.
        least = apart.groupBy("set_key").agg(F.slice(F.sort_array(F.collect_list("mark")), 1, LEAST_MARKS).alias("least_marks"))
        rest = keep(apart.join(brief.join(least, "set_key"), "set_key"))
        links = links.unionByName(tested(rest.alias("x").join(rest.alias("y"), F.expr(
            "x.mark = y.mark and x.set_key < y.set_key and x.label <> y.label") & _may_link(percent) & _under_one_mark())))
        labels = components(links)
        return keep_table(summaries.select("doc_id", "text_key", "n_shingles", "set_key").join(labels, "set_key", "left")
                          .withColumn("label", F.coalesce("label", "set_key")).drop("set_key"), "near-copies")


def near_copies(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity over a threshold.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space, A-Z lower-cased. A text shorter than
    ``n_words`` words is one n-gram. Two documents link when ``100 * common >= percent *
    union``. Returns one row per input row: ``doc_id, n_shingles, component_id``, the
    latter being the least ``doc_id`` that links lead to, itself included.

    Null, empty and blank texts have no n-grams and link with nothing. Repeated rows link
    with each other. Rows with a null ``doc_id`` take part; a group without any id has a
    null ``component_id``. An empty table gives an empty result.
    """
    rows = _grouped(docs, n_words, percent)
    least = rows.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document, that with the least ``doc_id``, of each group of near copies.

    Groups are those of :func:`near_copies`. All columns stay. Texts without words are in no
    group and stay. Of exact copies of a row, one stays.
    """
    rows = _grouped(docs, n_words, percent).where("n_shingles > 0")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = rows.groupBy("label").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_key")
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                         F.xxhash64("text").alias("text_key"), F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("worded"))
    kept = (packed.alias("p").where("worded").join(first.alias("f"), F.expr(
        "p.doc_id <=> f.doc_id and p.text_key = f.text_key"), "left_semi").dropDuplicates(["doc_id", "text_key"]))
    return kept.unionByName(packed.where("worded is null or not worded")).select("doc.*")
