"""Successor of each row within an ordered group, without one task per group.

``lead()`` over ``Window.partitionBy(station)`` sends every row of a station to one task,
which stalls when one station carries a large share of the data. Here the window runs
per (group, time bucket) instead, and the last row of each bucket finds its successor as
the first row of the group's next non-empty bucket. That second step works on one row per
(group, bucket), a table that grows with the time span, not with the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, group: list[str], order: list[Column], sort_key: Column,
              bucket: Column, carry: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each column in ``carry``, taken from the next row of the group.

    ``order`` is the window ordering (a total order within the group); ``sort_key`` is a
    struct expression that sorts the same way under ``min``; ``bucket`` must not decrease
    along that order (for example the day of the ordering timestamp). The last row of a
    group gets nulls.
    """
    b = "_bucket"
    d = df.withColumn(b, bucket).withColumn("_sk", sort_key)
    w = Window.partitionBy(*group, b).orderBy(*order)
    nxt = F.lead(F.struct(*[F.col(c) for c in carry])).over(w)
    d = d.withColumn("_nx", nxt)
    # First row of every (group, bucket), and the first row of the next bucket.
    firsts = (d.groupBy(*group, b)
              .agg(F.min_by(F.struct(*[F.col(c) for c in carry]), F.col("_sk")).alias("_first")))
    wb = Window.partitionBy(*group).orderBy(b)
    bridge = firsts.select(*group, b, F.lead("_first").over(wb).alias("_bridge"))
    d = d.join(bridge, [*group, b], "left")
    filled = F.coalesce(F.col("_nx"), F.col("_bridge"))
    return d.select(
        *[F.col(c) for c in df.columns],
        *[filled[c].alias(prefix + c) for c in carry],
    )
