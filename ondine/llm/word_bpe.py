"""Byte-pair encoding and decoding of texts with a published vocabulary file.

A text is cut into words, and every word is encoded by itself. A short word is held as one
contiguous array of part boundaries and one of the ranks of neighbouring parts: the least
rank is looked up by a scan, its boundary deleted, and the two ranks beside it refreshed.
Long words, such as rows of a thousand dashes, keep their ranks in a heap instead, so their
cost doesn't grow with the square of their length. Both merge in the same order.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ondine.llm.hashing import runs

#: Words up to this many bytes are merged by scanning, and remembered.
SHORT_WORD = 64
#: Words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
#: Rank of neighbours that don't merge, and a token that has become part of another.
NEVER, GONE = 1 << 62, -1
#: Bits for a token id in the key of a pair.
PAIR_BITS = 24
#: Unicode's white space, for regular expressions.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _class_of(category: str, end: int) -> str:
    """The characters below ``end`` of a Unicode category, such as L, as ranges for a regular expression."""
    inside = np.array([unicodedata.category(chr(c))[0] == category for c in range(end)])
    edges = np.flatnonzero(np.diff(np.r_[0, inside, 0]))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))


def _word_patterns(pattern: str) -> list[str]:
    """A vocabulary file's pattern, whose bracketed classes name categories, for Python.

    One each for texts in ASCII, texts of characters up to U+FFFF, and all others; a class of
    few ranges is searched much faster.
    """
    return [pattern.replace(r"\s", WHITE_SPACE).replace(r"\p{L}", _class_of("L", end)).replace(
        r"\p{N}", _class_of("N", end)) for end in (0x80, 0x10000, sys.maxunicode + 1)]


class Vocabulary(NamedTuple):
    """What a vocabulary file says, in the form that texts are encoded by."""

    tokens: dict[int, str]
    #: Rank of each merge by the ids of its two parts, and the id that it makes by rank.
    ranks: dict[int, int]
    joined: list[int]
    #: The token of each byte within a word, and as its last one.
    inner: list[int]
    last: list[int]
    #: Patterns of words: in ASCII, with characters up to U+FFFF, and with any.
    patterns: list[str]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file in the JSON format of public tokenizers.

    Its normalisation has to be NFC, single spaces and lower case, and its words have to be
    cut by one pattern and then spelled in bytes. Anything else raises an error, since it
    would give other tokens.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
    split, spelled = spec["pre_tokenizer"]["pretokenizers"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    if (steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"]
            or spelled["type"] != "ByteLevel" or spelled["add_prefix_space"] or spec["decoder"] is not None
            or model["type"] != "BPE" or model["ignore_merges"] or not plain):
        raise ValueError(f"{path} holds a kind of vocabulary that this module can't apply")
    ids, word_end, letters = model["vocab"], model["end_of_word_suffix"] or "", byte_letters()
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return Vocabulary(
        {i: token for token, i in (ids | special).items()},
        {ids[a] << PAIR_BITS | ids[b]: rank for rank, (a, b) in enumerate(merges)}, [ids[a + b] for a, b in merges],
        [ids[x] for x in letters], [ids[x + word_end] for x in letters],
        _word_patterns(split["pattern"]["Regex"]), special)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabularies spelled in bytes.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters
    from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 0x100 + hidden.index(b)) for b in range(256)]


def _merge_by_scan(parts: list[int], ranks: dict[int, int], joined: list[int]) -> list[int]:
    """Merge ``parts``, the tokens between a short word's boundaries, in order of rank."""
    rank = ranks.get
    near = [rank(a << PAIR_BITS | b, NEVER) for a, b in zip(parts, parts[1:])]
    while near:
        least = min(near)
        if least == NEVER:
            break
        i = near.index(least)
        del near[i], parts[i + 1]
        part = parts[i] = joined[least]
        if i > 0:
            near[i - 1] = rank(parts[i - 1] << PAIR_BITS | part, NEVER)
        if i < len(near):
            near[i] = rank(part << PAIR_BITS | parts[i + 1], NEVER)
    return parts


def _merge_by_heap(parts: list[int], ranks: dict[int, int], joined: list[int]) -> list[int]:
    """The same merges as :func:`_merge_by_scan`, for long words."""
    size = len(parts)
    after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
    heap: list[tuple[int, int, int, int]] = []

    def push(i: int) -> None:
        j = after[i]
        if j < size and (rank := ranks.get(parts[i] << PAIR_BITS | parts[j])) is not None:
            heapq.heappush(heap, (rank, i, parts[i], parts[j]))

    for i in range(size):
        push(i)
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= size or parts[j] != right:
            continue  # one of the two parts has changed since
        parts[i], parts[j], after[i] = joined[rank], GONE, after[j]
        if after[i] < size:
            before[after[i]] = i
        push(i)
        if before[i] >= 0:
            push(before[i])
    return [part for part in parts if part != GONE]


class _Words(dict):
    """Packed token ids by word, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        _, ranks, joined, inner, last, *_ = self.vocabulary
        spelled = word.encode("utf-8", "replace")
        parts = [inner[b] for b in spelled]
        parts[-1] = last[spelled[-1]]
        if len(parts) > SHORT_WORD:
            return _packed(_merge_by_heap(parts, ranks, joined))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = _packed(_merge_by_scan(parts, ranks, joined))
        return ids


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def text_encoder(vocabulary: Vocabulary) -> Callable[[str | None], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers."""
    words, special = _Words(vocabulary), vocabulary.special
    find_ascii, find_short, find_any = [re.compile(p).findall for p in vocabulary.patterns]
    is_wide = re.compile("[\U00010000-\U0010ffff]").search
    cut = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def plain(text: str) -> bytes:
        find = find_ascii
        if not text.isascii():
            # Letter by letter: a capital sigma has the same lower case wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            find = find_any if is_wide(text) else find_short
        return b"".join(map(words.__getitem__, find(text.lower())))

    def encode(text: str | None) -> bytes:
        if not isinstance(text, str):
            return b""
        parts, start = [], 0
        for found in cut.finditer(text) if cut else ():
            parts += [plain(text[start:found.start()]), _packed([special[found.group()]])]
            start = found.end()
        return b"".join([*parts, plain(text[start:])])
    return encode


def decode(ids: bytes | None, tokens: dict[int, str]) -> str:
    """The text of packed token ids.

    The vocabulary names no decoder, so this is its tokens in order, with a space between them
    and with their word ends. Ids without a token are left out; null gives an empty text.
    """
    return " ".join([tokens[i] for i in np.frombuffer(ids or b"", dtype="<u4").tolist() if i in tokens])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every ``text`` whole, and decode it again.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``ids`` (binary: little-endian unsigned 32-bit integers, as training files hold them) and
    ``decoded``, one row per input row. Special tokens that a text spells out become their own
    ids. Null and empty texts, and those of white space only, have no tokens. An empty table
    gives an empty result.

    Letters are those of Python's version of Unicode, so newer ones count as signs. The
    vocabulary is sent to all tasks; it is as large as its file, whatever the number of texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary(*shared.value)
        encoded = text_encoder(known)
        for batch in batches:
            at = 0
            for texts in runs(batch["text"]):  # results are handed on a few at a time, to bound memory
                ids = [encoded(text) for text in texts]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at:at + len(texts)].to_numpy(), "ids": ids,
                                    "decoded": [decode(i, known.tokens) for i in ids]})
                at += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {id_type}, ids binary, decoded string")


def default_vocabulary() -> str:
    """Path of the word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
