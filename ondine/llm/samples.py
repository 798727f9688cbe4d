"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Join ``docs`` with about ``most`` rows of ``labels`` for either value, 0 and 1, of ``label``.

    Rows are chosen by a hash of ``doc_id``, so reruns agree, before the join; what is sent
    to the executors thus stays small however many labels there are. Labels without an id or
    a value of 0 or 1 are left out. Adds ``weight``: how many labelled rows a row stands for.
    Models need it to learn how frequent either value really is.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    share = F.when(F.col(label) == 1, min(1.0, most / counts.get(1, 1))).otherwise(min(1.0, most / counts.get(0, 1)))
    chosen = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
              .withColumn("weight", 1 / share))
    return docs.join(F.broadcast(chosen), "doc_id")
