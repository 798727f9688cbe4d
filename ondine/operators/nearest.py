"""Exact search for the most similar sparse vectors, without comparing all pairs.

Joining two tables on their common features pairs up nearly everything once a feature is
frequent. :func:`nearest` first finds ``k`` good partners for each query through the heaviest
items of each feature, which is cheap. The worst of them is a limit that all others must reach,
so a query only has to be joined on its rarest features: those behind them, even all together,
are too light to reach the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Similarities are rounded to this many decimals, and equal when they round to the same number.
DECIMALS = 9
_SLACK = 2 * 10.0 ** -DECIMALS


def unit_vectors(weights: DataFrame) -> DataFrame:
    """``id`` and ``vector``, a map of features to weights of length 1, from rows of ``id,
    feature, weight``. Weights of 0 are left out, and so are ids without others."""
    entry = F.collect_list(F.struct("feature", "weight"))
    whole = weights.filter("weight > 0").groupBy("id").agg(
        F.map_from_entries(entry).alias("_w"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    return whole.select("id", F.transform_values("_w", lambda _, w: w / F.col("_norm")).alias("vector"))


def _similarities(pairs: DataFrame, queries: DataFrame, items: DataFrame) -> DataFrame:
    both = (pairs.select("query_id", "item_id")
            .join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("_q")), "query_id")
            .join(items.select(F.col("id").alias("item_id"), F.col("vector").alias("_i")), "item_id"))
    dot = F.aggregate(F.map_entries("_q"), F.lit(0.0), lambda total, entry: total + entry["value"] * F.coalesce(
        F.try_element_at("_i", entry["key"]), F.lit(0.0)))
    return both.select("query_id", "item_id", F.round(dot, DECIMALS).alias("similarity"))


def nearest(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``query_id, item_id, similarity``: each query's ``k`` most similar items by cosine, and all
    that are as similar as the last of them. Items with a similarity of 0 are none.

    Both tables come from :func:`unit_vectors` and have positive weights. They are read several
    times, so pass stored tables. Make equal vectors one row, or all of them tie with each other.
    """
    wanted = queries.select(F.col("id").alias("query_id"), F.explode("vector").alias("feature", "q"))
    offered = items.select(F.col("id").alias("item_id"), F.explode("vector").alias("feature", "i"))
    product = F.sum(F.col("q") * F.col("i")).alias("partial")

    heaviest = Window.partitionBy("feature").orderBy(F.col("i").desc(), "item_id")
    heavy = offered.withColumn("_n", F.row_number().over(heaviest)).filter(F.col("_n") <= 2 * k).drop("_n")
    promising = Window.partitionBy("query_id").orderBy(F.col("partial").desc(), "item_id")
    first = (wanted.join(heavy, "feature").groupBy("query_id", "item_id").agg(product)
             .withColumn("_n", F.row_number().over(promising)).filter(F.col("_n") <= k))
    limits = (_similarities(first, queries, items).groupBy("query_id")
              .agg(F.when(F.count("*") == k, F.min("similarity") - _SLACK).otherwise(0.0).alias("least")))

    # Rarest features first: "rest" is the length of a feature together with all behind it.
    counts = offered.groupBy("feature").agg(F.count("*").alias("_items"))
    behind = Window.partitionBy("query_id").orderBy("_items", "feature").rowsBetween(0, Window.unboundedFollowing)
    square = F.col("q") * F.col("q")
    needed = (wanted.join(counts, "feature").join(limits, "query_id")
              .withColumn("_rest", F.sum(square).over(behind))
              .filter(F.sqrt("_rest") >= F.col("least"))
              .withColumn("_after", F.min(F.col("_rest") - square).over(Window.partitionBy("query_id"))))
    candidates = (needed.join(offered, "feature").groupBy("query_id", "item_id")
                  .agg(product, F.first("least").alias("least"), F.first("_after").alias("_after"))
                  .filter(F.col("partial") + F.sqrt(F.greatest("_after", F.lit(0.0))) + _SLACK >= F.col("least")))
    best = Window.partitionBy("query_id").orderBy(F.col("similarity").desc())
    return (_similarities(candidates, queries, items).filter("similarity > 0")
            .withColumn("_n", F.rank().over(best)).filter(F.col("_n") <= k).drop("_n"))
