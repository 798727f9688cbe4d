"""Identify languages with a string kernel and kernel ridge regression.

The kernel of two texts is the number of character n-grams, of all lengths up to
``MAX_GRAM``, that both contain, divided by the geometric mean of their own numbers. It is
approximated from landmark texts (Nyström). One ridge regression per language separates it
from the rest. Texts are scored in batches by matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine.llm.hashing import char_codes, char_grams, runs

MAX_GRAM = 3
#: Hash buckets for the n-grams' presence: two to this power.
GRAM_BITS = 13
#: Distinct texts per language from which the model is fitted, and landmarks among them.
FIT_TEXTS, LANDMARKS = 150, 24
RIDGE = 1e-2


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each n-gram bucket for each language


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: 1 for each bucket whose n-grams it contains, in lower case."""
    codes, owner = char_codes([t.lower() for t in texts])
    found = np.zeros((len(texts), 1 << GRAM_BITS), dtype=np.float32)
    for n in range(1, MAX_GRAM + 1):
        if len(codes) < n:
            break
        grams = char_grams(codes, n) >> np.uint64(64 - GRAM_BITS)
        whole = owner[:len(grams)] == owner[n - 1:]
        found[owner[:len(grams)][whole], grams[whole].astype(np.int64)] = 1
    return found


def _unit(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def _packed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [np.packbits(row.astype(bool)).tobytes() for part in runs(batch["text"]) for row in presence(part)]
        yield pd.DataFrame({"lang": batch["lang"], "draw": batch["draw"], "grams": rows})


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on a sample of ``text`` and ``lang``: ``FIT_TEXTS`` distinct texts of each language.

    A language with fewer takes part with all of them. The sample depends on the texts only, not
    on how often each occurs. Rows without text or language are left out.
    """
    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .withColumn("draw", F.xxhash64("text")))
    distinct = rows.select("lang", "draw").distinct()
    counts = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), dtype=np.float32))
    # About twice as many as needed, of which the lowest draws are taken.
    chance = rows.sparkSession.createDataFrame(
        [(lang, int(min(1.0, 2 * FIT_TEXTS / n) * (1 << 30))) for lang, n in counts.items()], "lang string, most long")
    drawn = (distinct.withColumn("place", F.pmod("draw", F.lit(1 << 30))).join(F.broadcast(chance), "lang")
             .where("place < most").select("lang", "place", "draw").toPandas().sort_values(["lang", "place", "draw"]))
    chosen = rows.sparkSession.createDataFrame(
        drawn.groupby("lang").head(FIT_TEXTS)[["lang", "draw"]], "lang string, draw long")
    sample = (rows.join(F.broadcast(chosen), ["lang", "draw"]).dropDuplicates(["lang", "draw"])
              .select("text", "lang", "draw")
              .mapInPandas(_packed, "lang string, draw long, grams binary").toPandas()
              .sort_values(["lang", "draw"]))
    found = _unit(np.stack([np.unpackbits(np.frombuffer(g, np.uint8)) for g in sample["grams"]]).astype(np.float32))
    landmarks = found[(sample.groupby("lang").cumcount() < LANDMARKS).to_numpy()]
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T + 1e-6 * np.eye(len(landmarks)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    mapped = found @ landmarks.T @ whiten
    languages = sorted(set(sample["lang"]))
    sizes = sample["lang"].value_counts()
    wanted = (sample["lang"].to_numpy()[:, None] == np.array(languages, dtype=object)).astype(np.float64)
    balance = (1 / sizes[sample["lang"]].to_numpy())[:, None]  # each language counts alike
    ridge = np.linalg.solve(mapped.T @ (balance * mapped) + RIDGE / len(found) * np.eye(mapped.shape[1]),
                            mapped.T @ (balance * wanted))
    # The kernel is an inner product, so landmarks and regression fold into one matrix.
    return LanguageModel(languages, (landmarks.T @ whiten @ ridge).astype(np.float32))


def language_of(model: LanguageModel) -> Callable:
    """A column function from texts to ``lang_pred`` and ``score`` (0 to 1).

    Null texts, texts without a letter, and all texts under a model without languages get
    ``und`` and 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for part in runs(texts):
            lettered = np.array([any(map(str.isalpha, t)) for t in part])
            if not model.languages or not lettered.any():
                names += ["und"] * len(part)
                scores += [0.0] * len(part)
                continue
            results = _unit(presence(part)) @ model.weights
            best = results.argmax(axis=1)
            names += [model.languages[b] if known else "und" for b, known in zip(best, lettered, strict=True)]
            scores += np.where(lettered, results.max(axis=1).clip(0, 1), 0.0).tolist()
        return pd.DataFrame({"lang_pred": names, "score": np.asarray(scores, dtype=np.float64)})
    return predict
