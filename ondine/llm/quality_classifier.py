"""Score text quality with a small convolutional network over bytes, in numpy.

Learned filters slide over all bytes of a document. Their highest answers in each of its
overlapping chunks are averaged over the chunks and combined into one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine.llm.hashing import runs
from ondine.llm.samples import labelled_sample

#: Bytes a filter sees, filters, and units of the last layer.
WIDTH, FILTERS, HIDDEN = 4, 16, 16
#: A chunk is two neighbouring blocks of this many bytes; the next starts one block later.
BLOCK = 128
#: Labelled texts of either class for fitting, about, and chunks known of each of them: all of a
#: text up to 8 KB, and as many spread over a longer one (up to 50 MB in all).
FIT_TEXTS, FIT_CHUNKS = 1500, 64
#: Chunks of a text that one step of the fitting looks at, drawn anew each time.
STEP_CHUNKS = 6
EPOCHS, BATCH, RATE = 14, 48, 0.01


class Network(NamedTuple):
    filters: np.ndarray  # WIDTH x 256 x FILTERS: each byte's part of each answer
    bias: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray


def _answers(filters: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Each filter's answer at each byte but the last ``WIDTH - 1``."""
    size = data.shape[-1] - WIDTH + 1
    out = filters[0][data[..., :size]]
    for k in range(1, WIDTH):
        out += filters[k][data[..., k:k + size]]
    return out


def _padded(text: str) -> bytes:
    """UTF-8 with zeros up to a whole number of blocks, two at least."""
    data = text.encode("utf-8", "replace")
    return data.ljust(max(2, -(-len(data) // BLOCK)) * BLOCK, b"\0")


def _combine(net: Network, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(pooled @ net.inner + net.inner_bias)
    return hidden, 1 / (1 + np.exp(-np.clip(hidden @ net.outer + net.outer_bias, -30, 30)))


def score_texts(net: Network, texts: list[str]) -> np.ndarray:
    """The probability of good quality of each whole text."""
    padded = [_padded(t) for t in texts]
    data = np.frombuffer(b"".join(padded) + b"\0" * (WIDTH - 1), dtype=np.uint8)
    step = 1024 * BLOCK
    blocks = np.concatenate([
        _answers(net.filters, data[i:i + step + WIDTH - 1]).reshape(-1, BLOCK, FILTERS).max(axis=1)
        for i in range(0, len(data) - WIDTH + 1, step)])
    last = np.cumsum([len(p) // BLOCK for p in padded])
    first = np.r_[0, last[:-1]]
    chunks = np.maximum(np.maximum(blocks, np.r_[blocks[1:], blocks[-1:]]) + net.bias, 0)
    chunks[last - 1] = 0  # would reach into the next text
    pooled = np.add.reduceat(chunks, first, axis=0) / (last - first - 1)[:, None]
    return _combine(net, pooled)[1]


def _train(chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Network:
    """Fit by Adam. ``chunks``: texts x FIT_CHUNKS x bytes, of which the first ``counts`` are in use."""
    rng = np.random.default_rng(0)
    shapes = [(WIDTH, 256, FILTERS), (FILTERS,), (FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), ()]
    scales = [0.3, 0.0, FILTERS ** -0.5, 0.0, HIDDEN ** -0.5, 0.0]
    values = [(rng.normal(size=s) * scale).astype(np.float32) for s, scale in zip(shapes, scales, strict=True)]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    in_use = np.arange(chunks.shape[1]) < counts[:, None]
    steps = max(1, EPOCHS * max(len(chunks), 600) // BATCH)
    order = np.concatenate([rng.permutation(len(chunks)) for _ in range(steps * BATCH // len(chunks) + 1)])
    for step in range(steps):
        rows = order[step * BATCH:(step + 1) * BATCH]
        drawn = np.where(in_use[rows], rng.random((len(rows), chunks.shape[1])), 1).argsort(axis=1)[:, :STEP_CHUNKS]
        net, data, number = Network(*values), chunks[rows[:, None], drawn], np.minimum(counts[rows], STEP_CHUNKS)
        used = (np.arange(drawn.shape[1]) < number[:, None])[..., None]
        answers = _answers(net.filters, data)
        place = answers.argmax(axis=2)
        highest = np.take_along_axis(answers, place[:, :, None], axis=2)[:, :, 0] + net.bias
        share = used / number[:, None, None]
        pooled = (np.maximum(highest, 0) * share).sum(axis=1)
        hidden, chance = _combine(net, pooled)
        error = (chance - labels[rows]) / len(rows)
        back = error[:, None] * net.outer * (1 - hidden**2)
        lit = (back @ net.inner.T)[:, None] * share * (highest > 0)
        slopes = np.zeros(net.filters.size)
        for k in range(WIDTH):
            seen = np.take_along_axis(data, place + k, axis=2)
            at = (k * 256 + seen.astype(np.int64)) * FILTERS + np.arange(FILTERS)
            slopes += np.bincount(at.ravel(), lit.ravel(), minlength=len(slopes))
        slope = [slopes.reshape(net.filters.shape), lit.sum(axis=(0, 1)), pooled.T @ back, back.sum(axis=0),
                 hidden.T @ error, error.sum()]
        for i, (value, g) in enumerate(zip(values, slope, strict=True)):
            mean, square = moments[i]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            fair = (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-7)
            values[i] = (value - RATE * (1 - step / steps) * fair).astype(np.float32)
            moments[i] = [mean, square]
    return Network(*values)


def _cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            data = _padded(text) + b"\0" * (WIDTH - 1)
            number = (len(data) - WIDTH + 1) // BLOCK - 1
            starts = np.unique(np.linspace(0, number - 1, FIT_CHUNKS).round().astype(int)) * BLOCK
            rows.append([data[s:s + 2 * BLOCK + WIDTH - 1] for s in starts])
        yield batch[["label", "weight", "draw"]].assign(chunks=rows)


def fit_quality(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Fit on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``) marks.

    A label is 1 for good and 0 for bad. About ``FIT_TEXTS`` texts of either class are used,
    and up to ``FIT_CHUNKS`` chunks of each; which ones depends on the ids only. Null texts
    are left out. The scores keep to the classes' shares among all labels, also where one class
    was sampled more thinly. Without texts of both classes, the result is None.
    """
    sample = (labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "label"), "label", FIT_TEXTS)
              .where("text is not null").select("text", F.col("label").cast("int"), "weight", F.xxhash64("text").alias("draw"))
              .mapInPandas(_cut, "label int, weight double, draw long, chunks array<binary>").toPandas()
              .sort_values(["draw", "label"]))
    if sample["label"].nunique() < 2:
        return None
    chunks = np.zeros((len(sample), FIT_CHUNKS, 2 * BLOCK + WIDTH - 1), dtype=np.uint8)
    for out, parts in zip(chunks, sample["chunks"], strict=True):
        for i, part in enumerate(parts):
            out[i] = np.frombuffer(part, dtype=np.uint8)
    net = _train(chunks, sample["chunks"].map(len).to_numpy(), sample["label"].to_numpy(np.float32))
    weight = sample.groupby("label")["weight"].first()
    return net._replace(outer_bias=net.outer_bias + np.float32(np.log(weight[1] / weight[0])))


def quality_of(net: Network | None) -> Callable:
    """A column function from texts to the probability of good quality (double).

    Null and empty texts score like an empty text; without a network, every text gets 1/2.
    """
    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        if net is None:
            return pd.Series(np.full(len(texts), 0.5))
        scores = [score_texts(net, part) for part in runs(texts)]
        return pd.Series(np.concatenate([np.empty(0), *scores]).astype(np.float64))
    return predict
