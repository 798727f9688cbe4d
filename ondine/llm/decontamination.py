"""Find benchmark passages in documents, also when they were edited a little.

By the q-gram lemma, a passage of m characters that was changed by at most e edits still
shares ``m - q + 1 - q * e`` of its q-grams with the benchmark text, and their positions lie
on nearby diagonals. Shared q-grams are counted in overlapping bands of diagonals; only
bands that reach the bound are aligned, within the band, to confirm the leak.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine.llm.hashing import char_codes, char_grams, runs
from ondine.session import keep_table, scratch_tables

#: Characters per gram. With this many, a passage of 20 characters or more with the most edits
#: allowed still shares a gram; shorter ones allow none.
Q = 10
#: Edits allowed per character of a passage.
EDIT_RATE = 0.05
#: Shortest benchmark text that is looked for.
LEAST_CHARS = 12
#: Benchmark texts are looked up in parts of this many characters, or whole if shorter. A part
#: starts every ``PART_STEP`` characters, and one ends with the text.
PART_CHARS, PART_STEP = 200, 100
#: Characters of benchmark parts that executors hold at once.
BLOCK_CHARS = 8_000_000
#: Diagonals in a band, without the overlap.
BAND = 32
#: Shared grams that are counted at once, and bands that are aligned at once.
HITS_AT_ONCE, ALIGNED_BANDS = 2_000_000, 512
_FILTER_BITS = 22
LEAK = "struct<item_id:long,start:int,end:int,edits:int>"


class Passages(NamedTuple):
    """Benchmark parts with an index of their q-grams.

    Where a part repeats a gram within ``BAND`` characters, one entry holds the first and last
    place. So a part of one repeated character has few entries, and texts like it few hits.
    """

    item_ids: np.ndarray
    codes: list[np.ndarray]
    grams: np.ndarray  # sorted; each with its part and places
    parts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    known: np.ndarray  # whether any gram has these leading hash bits


def _normal(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes in lower case, every white space a blank; positions stay those of the text."""
    # The dotted capital I is the only letter whose lower case is longer than one character.
    codes, owner = char_codes([t.replace("\u0130", "i").lower() for t in texts])
    codes = np.where((codes >= 9) & (codes <= 13) | (codes == 160), np.uint32(32), codes)
    return codes, owner


def index_passages(items: pd.DataFrame) -> Passages:
    """Index the parts (``item_id, part``)."""
    codes = [_normal([t])[0] for t in items["part"]]
    grams = [char_grams(c, Q) if len(c) >= Q else np.empty(0, np.uint64) for c in codes]
    flat = np.concatenate([np.empty(0, np.uint64), *grams])
    parts = np.repeat(np.arange(len(codes)), [len(g) for g in grams])
    places = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]])
    order = np.lexsort((places, parts, flat))
    flat, parts, places = flat[order], parts[order], places[order]
    stretch = places // BAND
    starts = np.flatnonzero(np.r_[True, (flat[1:] != flat[:-1]) | (parts[1:] != parts[:-1]) | (stretch[1:] != stretch[:-1])][:len(flat)])
    known = np.zeros(1 << _FILTER_BITS, dtype=bool)
    known[flat >> np.uint64(64 - _FILTER_BITS)] = True
    return Passages(items["item_id"].to_numpy(np.int64), codes, flat[starts], parts[starts], places[starts],
                    places[np.r_[starts[1:], len(flat)][:len(starts)] - 1], known)


def align(passage: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits that turn ``passage`` into a piece of each text, and the pieces' bounds.

    Each row of ``texts`` is a band of the passage: its first possible start up to its last
    possible end.
    """
    width = texts.shape[1] - len(passage) + 1
    one = np.int64(1 << 32)  # costs count in the upper half, the piece's start in the lower
    slope = one * np.arange(width)
    row = np.repeat(np.arange(width, dtype=np.int64)[None], len(texts), axis=0)
    for i, code in enumerate(passage):
        step = row + one * (texts[:, i:i + width] != code)
        step[:, :-1] = np.minimum(step[:, :-1], row[:, 1:] + one)
        row = np.minimum.accumulate(step - slope, axis=1) + slope
    best = row.argmin(axis=1)
    least = row[np.arange(len(texts)), best]
    return least >> 32, least & (one - 1), best + len(passage)


def _bands(codes: np.ndarray, owner: np.ndarray, index: Passages) -> np.ndarray:
    """Bands with enough shared q-grams, as columns of part, text and first diagonal."""
    none = np.empty((3, 0), np.int64)
    if len(codes) < Q or not len(index.grams):
        return none
    grams = char_grams(codes, Q)
    at = np.flatnonzero(index.known[grams >> np.uint64(64 - _FILTER_BITS)])
    at = at[owner[at] == owner[at + Q - 1]]
    first = np.searchsorted(index.grams, grams[at])
    times = np.searchsorted(index.grams, grams[at], side="right") - first
    length = np.array([len(c) for c in index.codes])
    edits = (length * EDIT_RATE).astype(np.int64)
    # Hits are counted a bounded number at a time.
    keys, counts = none, np.empty(0, np.int64)
    for piece in np.array_split(np.arange(len(at)), max(1, int(times.sum()) // HITS_AT_ONCE)):
        hits = np.repeat(at[piece], times[piece])
        entry = np.repeat(first[piece] - np.r_[0, np.cumsum(times[piece])[:-1]][:len(piece)], times[piece]) + np.arange(len(hits))
        part = index.parts[entry]
        low, high = (hits - places[entry] for places in (index.last, index.first))
        # An entry's diagonals lie in one band or two; a band also reaches over into the next.
        apart = high // BAND != low // BAND
        again = low % BAND < edits[part]
        new = np.stack([np.r_[part, part[apart], part[again]], np.r_[owner[hits], owner[hits[apart]], owner[hits[again]]],
                        np.r_[low // BAND, high[apart] // BAND, low[again] // BAND - 1]])
        keys, inverse = np.unique(np.c_[keys, new], axis=1, return_inverse=True)
        counts = np.bincount(inverse.ravel(), np.r_[counts, np.ones(new.shape[1])], minlength=keys.shape[1]).astype(np.int64)
    enough = counts >= (length - Q + 1 - Q * edits)[keys[0]]
    return keys[:, enough] * np.array([[1], [1], [BAND]])


def find_in(texts: list[str], index: Passages) -> list[list[tuple[int, int, int, int]]]:
    """Leaks in each text: item, start, end and edits. Parts that overlap are one leak."""
    codes, owner = _normal(texts)
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    bands = _bands(codes, owner, index)
    places: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for group in np.split(np.arange(bands.shape[1]), np.flatnonzero(np.diff(bands[0])) + 1):
        for some in np.array_split(group, -(-len(group) // ALIGNED_BANDS) or 1):
            if not len(some):
                continue
            part, text, diagonal = int(bands[0, some[0]]), bands[1, some], bands[2, some]
            passage = index.codes[part]
            most = int(len(passage) * EDIT_RATE)
            # The band as a whole, also where it reaches beyond the text: no code equals the filler.
            low = diagonal - most
            place = low[:, None] + np.arange(BAND + 3 * most + len(passage))
            inside = (place >= starts[text][:, None]) & (place < starts[text + 1][:, None])
            window = np.where(inside, codes[place.clip(0, len(codes) - 1)], np.uint32(2**32 - 1))
            for edits, start, end, t, offset in zip(*align(passage, window), text, low - starts[text], strict=True):
                if edits <= most:
                    places.setdefault((int(t), int(index.item_ids[part])), []).append(
                        (max(int(offset + start), 0), min(int(offset + end), len(texts[t])), int(edits)))
    leaks: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
    for (text, item), found in places.items():
        start, end, edits = -1, -1, 0
        for a, b, n in [*sorted(found), (len(texts[text]) + 1, 0, 0)]:
            if a < end:
                end, edits = max(end, b), max(edits, n)
                continue
            if end > 0:
                leaks[text].append((item, start, end, edits))
            start, end, edits = a, b, n
    return [sorted(x) for x in leaks]


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """Add the benchmark passages found in each ``text``: an array of ``item_id, start, end, edits``.

    ``benchmark`` has ``item_id, text``. A text leaks if a document holds it whole, or a stretch
    of it of ``PART_CHARS + PART_STEP`` characters, with at most one edit in twenty characters.
    ``start`` and ``end`` count characters of the document; ``edits`` are those of the stretch's
    most edited part. Case and kind of white space don't matter. Benchmark texts under
    ``LEAST_CHARS`` characters, null texts and null ids are ignored. All rows and columns of
    ``docs`` stay, but for one called like the new column; null and empty texts hold no leaks.

    The benchmark goes to the executors in blocks of bounded size, one in each pass over the
    documents.
    """
    text = F.col("text")
    last = F.greatest(F.length(text) - PART_CHARS, F.lit(0))
    begins = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(PART_STEP)), F.array(last)))
    parts = (benchmark.where("text is not null and item_id is not null").where(F.length(text) >= LEAST_CHARS)
             .select("item_id", "text").distinct().select("item_id", "text", F.explode(begins).alias("begin"))
             .select("item_id", "begin", F.substring(text, F.col("begin") + 1, F.lit(PART_CHARS)).alias("part")))
    total = parts.agg(F.sum(F.length("part"))).first()[0] or 0
    blocks = 1 if total <= BLOCK_CHARS else -(-2 * total // BLOCK_CHARS)
    spark, kept = docs.sparkSession, [c for c in docs.columns if c.lower() != name.lower()]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], F.array().cast(f"array<{LEAK}>").alias(name))
    with scratch_tables(spark, "leaks") as keep:
        for block in range(blocks):
            # Neighbouring parts stay together, so that their leaks can be joined.
            own = parts.where(F.pmod(F.xxhash64("item_id", F.floor(F.col("begin") / (100 * PART_STEP))), F.lit(blocks)) == block)
            index = spark.sparkContext.broadcast(tuple(index_passages(own.toPandas())))
            found = found.withColumn(name, F.concat(F.col(f"`{name}`"), _finder(index)(text)))
            if blocks > 1:
                found = keep_table(found, "leaks") if block == blocks - 1 else keep(found)
                index.unpersist()
    return found


def _finder(index):
    @F.pandas_udf(f"array<{LEAK}>")
    def find(texts: pd.Series) -> pd.Series:
        passages, names = Passages(*index.value), ("item_id", "start", "end", "edits")
        return pd.Series([[dict(zip(names, leak, strict=True)) for leak in leaks]
                          for part in runs(texts) for leaks in find_in(part, passages)], dtype=object)
    return find
