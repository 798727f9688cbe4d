"""Joins between polls, the planned programme grid and what was aired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookback_grid(polls: DataFrame, schedule: DataFrame, lookback_s: int = 3600,
                  bucket_s: int = 3600) -> DataFrame:
    """For each poll, the planned steps of its station overlapping ``[t - lookback, t]``.

    ``t`` is the poll instant in whole epoch seconds; a step pairs when
    ``start <= t`` and ``end >= t - lookback`` (both inclusive). This range condition is
    turned into an equi-join: polls are keyed by ``(station, t // bucket)``; each step
    is replicated once per bucket that can hold a matching ``t`` (from ``start`` to
    ``end + lookback``, clipped to the polls' overall time range), so every pair meets
    in exactly one bucket and no station-wide product is formed.
    """
    p = polls.select("station_id", "polled_at",
                     F.floor(F.unix_micros("polled_at") / 1_000_000).alias("_t"))
    p = p.withColumn("_b", F.floor(F.col("_t") / bucket_s))
    span = p.agg(F.min("_t").alias("lo"), F.max("_t").alias("hi")).first()
    if span is None or span["lo"] is None:
        return polls.sparkSession.createDataFrame(
            [], "station_id string, polled_at timestamp, start bigint, end bigint, step_id string")
    lo, hi = span["lo"], span["hi"]
    first = F.greatest(F.col("start"), F.lit(lo))
    last = F.least(F.col("end") + lookback_s, F.lit(hi))
    s = (schedule.filter((F.col("start") <= hi) & (F.col("end") >= lo - lookback_s)
                         & (first <= last))
         .withColumn("_b", F.explode(F.sequence(F.floor(first / bucket_s),
                                                F.floor(last / bucket_s)))))
    pairs = p.join(s, ["station_id", "_b"]).filter(
        (F.col("start") <= F.col("_t")) & (F.col("end") >= F.col("_t") - lookback_s))
    return pairs.select("station_id", "polled_at", "start", "end", "step_id")


def schedule_adherence(airings: DataFrame, schedule: DataFrame) -> DataFrame:
    """Planned against aired bounds for steps matched on station and a real step id."""
    plan = schedule.filter(F.col("step_id").isNotNull() & (F.col("step_id") != "")).select(
        "station_id", "step_id", F.timestamp_seconds("start").alias("planned_start"),
        F.timestamp_seconds("end").alias("planned_end"), F.col("start").alias("_ps"),
        F.col("end").alias("_pe"))
    aired = airings.filter(F.col("step_id").isNotNull() & (F.col("step_id") != "")).select(
        "station_id", "step_id", "start_time", "end_time")
    return plan.join(aired, ["station_id", "step_id"]).select(
        "station_id", "step_id", "planned_start", "planned_end", "start_time", "end_time",
        (F.unix_seconds("start_time") - F.col("_ps")).alias("start_delay_s"),
        (F.unix_seconds("end_time") - F.col("_pe")).alias("overrun_s"))
