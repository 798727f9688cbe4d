"""What follows what on a station: content-type transitions and a next-type forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.operators.sequences import with_next


def transitions(airings: DataFrame) -> DataFrame:
    """Each airing with the content type and start of the station's next airing.

    Order: start time, then step id ascending with null ids last. The successor is
    found per (station, day) and bridged across days, so a busy station is not
    funnelled through one task.
    """
    a = airings.filter(F.col("start_time").isNotNull()).select(
        "station_id", "step_id", "start_time", "content_type")
    order = [F.col("start_time"), F.col("step_id").asc_nulls_last()]
    sort_key = F.struct("start_time", F.col("step_id").isNull(), "step_id")
    nxt = with_next(a, ["station_id"], order, sort_key, F.to_date("start_time"),
                    ["start_time", "content_type"])
    return (nxt.filter(F.col("next_content_type").isNotNull() | F.col("next_start_time").isNotNull())
            .select("station_id", F.col("content_type").alias("from_type"),
                    F.col("next_content_type").alias("to_type"),
                    F.col("start_time").alias("from_start"),
                    F.col("next_start_time").alias("to_start")))


def next_content_transitions(airings: DataFrame) -> DataFrame:
    """Transition counts per station and the probability of each next type."""
    counts = transitions(airings).groupBy("station_id", "from_type", "to_type").agg(
        F.count("*").alias("transitions"))
    w = Window.partitionBy("station_id", "from_type")
    return counts.withColumn("probability", F.col("transitions") / F.sum("transitions").over(w))


def next_content_forecast(airings: DataFrame, train_fraction: float = 0.8,
                          fallback: str = "music") -> DataFrame:
    """Accuracy of a most-frequent-successor model, trained before a time cut.

    The cut is ``least start + train_fraction * (greatest - least)``, in whole seconds.
    Training transitions end before the cut; test transitions start at or after it.
    The model predicts, per station and current type, the most frequent next type in
    training (ties by type name); without such history the station's most frequent
    next type; without any history ``fallback``.
    """
    t = transitions(airings).withColumns({
        "_from_s": F.unix_seconds("from_start"), "_to_s": F.unix_seconds("to_start")})
    bounds = airings.filter(F.col("start_time").isNotNull()).agg(
        F.min(F.unix_seconds("start_time")).alias("lo"),
        F.max(F.unix_seconds("start_time")).alias("hi")).first()
    spark = airings.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame(
            [], "station_id string, test_transitions bigint, correct bigint, accuracy double")
    lo, hi = bounds["lo"], bounds["hi"]
    scaled = int(round(train_fraction * 10**6))
    cut = lo + (scaled * (hi - lo)) // 10**6
    train = t.filter(F.col("_to_s") < cut)
    test = t.filter(F.col("_from_s") >= cut)

    def best(df, keys, name):
        counts = df.groupBy(*keys, "to_type").agg(F.count("*").alias("_n"))
        w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col("to_type"))
        return (counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
                .select(*keys, F.col("to_type").alias(name)))

    by_type = best(train, ["station_id", "from_type"], "_p1")
    by_station = best(train, ["station_id"], "_p2")
    scored = (test.join(by_type, ["station_id", "from_type"], "left")
              .join(by_station, ["station_id"], "left")
              .withColumn("_pred", F.coalesce("_p1", "_p2", F.lit(fallback))))
    return scored.groupBy("station_id").agg(
        F.count("*").alias("test_transitions"),
        F.count_if(F.col("_pred") == F.col("to_type")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("test_transitions"))
