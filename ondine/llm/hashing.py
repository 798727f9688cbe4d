"""Vectorised 64-bit hashes of words, shingles and character n-grams (numpy, inside tasks).

All functions work on whole texts and are stable across processes and machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Odd multiplier of the polynomial hashes; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Texts are hashed in runs of about this many characters and at most so many texts, which
#: bounds the arrays' memory.
RUN_CHARS, RUN_TEXTS = 1 << 20, 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def runs(texts: Iterable[str | None], limit: int = RUN_CHARS) -> Iterator[list[str]]:
    """Cut a column of texts into lists of about ``limit`` characters (null becomes '')."""
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        part.append(text)
        size += len(text)
        if size >= limit or len(part) >= RUN_TEXTS:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word (run of characters other than ASCII white space, A-Z lower-cased).

    Returns the hashes of all words in order and, per text, where its words start in
    that array (one more entry than texts).
    """
    encoded = [t.encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)
    text_ends = np.cumsum([len(x) + 1 for x in encoded])
    space = _IS_SPACE[data]
    inner = ~space
    starts = np.flatnonzero(inner & np.r_[True, space[:-1]])
    ends = np.flatnonzero(space & np.r_[False, inner[:-1]])
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    back = _powers(pow(BASE, -1, 2**64), len(data))
    words = mix((sums[ends] - sums[starts]) * back[starts])
    return words, np.r_[0, np.searchsorted(starts, text_ends)]


def shingle_sets(texts: list[str], n_words: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``n_words``-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, first = word_hashes(texts)
    padded = np.r_[words, np.zeros(n_words, dtype=np.uint64)]
    shingles = np.zeros(len(words), dtype=np.uint64)
    for k in range(n_words):
        shingles = shingles * np.uint64(BASE) + padded[k:k + len(words)]
    shingles = mix(shingles)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= n_words:
            yield np.unique(shingles[a:b - n_words + 1])
        elif b > a:
            value = 0
            for w in words[a:b]:
                value = (value * BASE + int(w)) % 2**64
            yield mix(np.array([value ^ int(b - a)], dtype=np.uint64))
        else:
            yield words[:0]


def char_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in one array, and the text that each belongs to."""
    sizes = [len(t) for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes, np.repeat(np.arange(len(texts)), sizes)


def char_grams(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram that starts at each character code (the last ``n - 1`` have none).

    Built by doubling: a 2k-gram's hash comes from the k-gram hashes of its halves.
    """
    values = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    out, done, half, width = None, 0, values, 1
    while True:
        if n & width:
            if out is None:
                out, done = half, width
            else:  # put this block behind what is there
                shift = np.uint64(pow(BASE, done, 2**64))
                size = len(codes) - done - width + 1
                out = out[:max(size, 0)] + half[done:done + max(size, 0)] * shift
                done += width
        if done == n:
            return mix(out)
        shift = np.uint64(pow(BASE, width, 2**64))
        size = max(len(codes) - 2 * width + 1, 0)
        half, width = half[:size] + half[width:width + size] * shift, 2 * width
