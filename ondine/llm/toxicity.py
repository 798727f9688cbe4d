"""Score toxicity categories with a chain of linear models.

The models come in a fixed order of categories. Each sees which telling terms a text holds,
and what the models before it predict. While fitting, those earlier predictions come from
models that haven't seen the row (out of fold), so later ones learn how far to trust them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ondine.llm.fields import fields
from ondine.session import scratch_tables

#: Terms that the models may use for each category, and documents of it in which a term must occur.
MAX_TERMS, LEAST_DOCS = 150, 3
STEM_CHARS = 4
FOLDS, RIDGE, STEPS = 3, 0.3, 60
_WORD = re.compile(r"\w+")


class Chain(NamedTuple):
    categories: list[str]
    terms: dict[str, int]
    weights: list[np.ndarray]  # per category: terms, earlier categories, constant


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-case words, and the beginnings of longer ones followed by ``*``."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:STEM_CHARS] + "*" for w in words if len(w) > STEM_CHARS}


def _counted(categories: list[str]) -> Callable:
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {c: Counter() for c in ["", *categories]}
            for row in batch.itertuples(index=False):
                terms = terms_of(row.text)
                found[""].update(terms)
                for category in categories:
                    if getattr(row, category) == 1:
                        found[category].update(terms)
            yield pd.DataFrame([(c, t, n) for c, terms in found.items() for t, n in terms.items()],
                               columns=["category", "term", "docs"])
    return count


def _telling_terms(sample: DataFrame, categories: list[str], sizes: dict[str, int]) -> dict[str, int]:
    """The terms that are most above their frequency elsewhere in each category, numbered."""
    counts = (sample.mapInPandas(_counted(categories), "category string, term string, docs long")
              .groupBy("term").pivot("category", ["", *categories]).agg(F.sum("docs")).na.fill(0)
              .withColumnRenamed("", "all_docs"))
    gains = []
    for category in categories:
        inside, total = sizes[category], sizes[""]
        rate = (F.col(category) + 0.1) / (inside + 1)
        others = (F.col("all_docs") - F.col(category) + 0.5) / (total - inside + 1)
        gain = F.log(rate / others) * F.sqrt(F.col(category))
        telling = (F.col(category) >= LEAST_DOCS) & (rate > 3 * others) & (gain > 0)
        gains.append(F.when(telling, F.struct(F.lit(category).alias("category"), gain.alias("gain"))))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("gain"), "term"))
    top = (counts.select("term", F.inline(F.array_compact(F.array(*gains)))).withColumn("place", place)
           .where(F.col("place") <= MAX_TERMS).select("term").distinct().orderBy("term"))
    return {row["term"]: i for i, row in enumerate(top.collect())}


def _features(found: Iterable[Iterable[int]], terms: int) -> np.ndarray:
    """Presence of each term and a last column of ones."""
    rows = list(found)
    out = np.zeros((len(rows), terms + 1), dtype=np.float32)
    for row, present in zip(out, rows, strict=True):
        row[list(present)] = 1
    out[:, -1] = 1
    return out


def _fit_linear(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a fixed bound on the curvature.

    Each row counts as often as ``times`` says.
    """
    curve = np.linalg.inv((x * times[:, None]).T @ x / 4 + RIDGE * np.eye(x.shape[1], dtype=np.float32))
    weights = np.zeros(x.shape[1], dtype=np.float32)
    for _ in range(STEPS):
        weights += curve @ (x.T @ (times * (y - _chance(x @ weights))) - RIDGE * weights)
    return weights


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_chain(labelled: DataFrame, categories: list[str], weight: str | None = None) -> Chain:
    """Fit the chain on ``text`` and one 0/1 column per category, in the chain's order.

    The driver gets the numbers of the telling terms in each row, so pass a bounded sample.
    Where some rows were sampled more thinly than others, the column ``weight`` says how many
    rows each stands for, so that the chances are those among all rows.
    Rows without a text, or with a null in any category, are left out. Without rows, every
    chance is 1/2. Categories may have any names.
    """
    names, categories = categories, [f"category{i}" for i in range(len(categories))]
    known = labelled.select("text", *[c.alias(own) for c, own in zip(fields(names), categories, strict=True)], (F.col(weight) if weight else F.lit(1.0)).alias("row weight")).dropna(
        subset=["text", *categories])
    with scratch_tables(labelled.sparkSession, "toxicity") as keep:
        sample = keep(known)
        sums = sample.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
        if not sums["n"]:
            return Chain(names, {}, [np.zeros(i + 1, np.float32) for i in range(len(categories))])
        terms = _telling_terms(sample, categories, {"": sums["n"], **{c: int(sums[c]) for c in categories}})

        def numbered(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [sorted(terms[t] for t in terms_of(text) & terms.keys()) for text in batch["text"]]
                yield batch[["draw", "row weight", *categories]].assign(found=found)

        kinds = ", ".join(f"`{c}` int" for c in categories)
        rows = (sample.withColumn("draw", F.xxhash64("text")).mapInPandas(numbered, f"draw long, `row weight` double, {kinds}, found array<int>")
                .toPandas().sort_values("draw"))
    x = _features(rows["found"], len(terms))
    times = (rows["row weight"] / rows["row weight"].min()).to_numpy(np.float32)
    fold = np.arange(len(x)) % FOLDS
    weights = []
    for category in categories:
        y = rows[category].to_numpy(np.float32)
        weights.append(_fit_linear(x, y, times))
        unseen = np.zeros(len(x), dtype=np.float32)
        for k in range(FOLDS):
            if (fold != k).any():
                unseen[fold == k] = _chance(x[fold == k] @ _fit_linear(x[fold != k], y[fold != k], times[fold != k]))
        x = np.insert(x, -1, unseen, axis=1)
    return Chain(names, terms, weights)


def toxicity_of(chain: Chain) -> Callable:
    """A column function from texts to one chance (double) per category.

    Null and empty texts hold no telling terms and get the chances of such a text.
    """
    @F.pandas_udf(StructType([StructField(c, DoubleType()) for c in chain.categories]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = chain.terms.keys()
        x = _features(([chain.terms[t] for t in terms_of(text) & known] for text in texts), len(known))
        for weights in chain.weights:
            x = np.insert(x, -1, _chance(x @ weights), axis=1)
        return pd.DataFrame(x[:, len(known):-1].astype(np.float64), columns=chain.categories)
    return predict
