"""What was published about each airing, and when it changed.

Every poll repeats an airing's data, nearly always unchanged. :func:`airing_history` keeps each
version once, with the time it held and the fields that changed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ondine.functions import columns as C
from ondine.operators.airings import AIRING_KEY, with_airing_key

#: Fields that differ from poll to poll by nature.
POLL_FIELDS = ("snapshot_time", "is_current")


def _canonical(skipped: tuple[str, ...]):
    """A pandas UDF that writes JSON objects in one way: keys sorted, null members left out.

    It imports nothing of this package, so Python workers don't need it.
    """
    @pandas_udf("string")
    def canonical(texts: pd.Series) -> pd.Series:
        import json

        def number(text):
            value = float(text)
            return int(value) if value.is_integer() else value

        def members(pairs):
            return {key: value for key, value in dict(pairs).items() if value is not None}

        def write(text):
            if text is None:
                return None
            found = json.loads(text, strict=False, parse_float=number, object_pairs_hook=members)
            return json.dumps({key: value for key, value in found.items() if key not in skipped},
                              sort_keys=True)
        return texts.map(write)
    return canonical


def _changed_keys():
    """A pandas UDF that lists the keys in which two canonical objects differ."""
    @pandas_udf("array<string>")
    def changed(before: pd.Series, after: pd.Series) -> pd.Series:
        import json

        def members(text):
            return {(key, json.dumps(value)) for key, value in json.loads(text).items()}
        return pd.Series([[] if old is None else sorted({key for key, _ in members(old) ^ members(new)})
                          for old, new in zip(before, after)])
    return changed


def airing_history(decoded: DataFrame) -> DataFrame:
    """One row per version of each airing's data.

    ``decoded`` holds topic records of :func:`ondine.operators.index.with_decoded`. Rejected
    records, those of no airing and those without a readable snapshot time are left out. Of
    records with one snapshot time the latest counts, so copies and records that are sent again
    change nothing, nor does the order of arrival.

    Contents are compared as JSON values: the order of keys doesn't matter and a null member
    equals an absent one. A content that returns later is a new version. ``valid_to`` is null for
    the version that still holds, and ``changed`` names the fields that differ from the version
    before. All steps after the one shuffle work on an airing's own few dozen sightings.
    """
    value = F.col("_v")
    sent = decoded.filter(F.col("reason").isNull()).select(
        value["station_id"].alias("station_id"), value["step_id"].alias("step_id"),
        value["broadcast_start"].alias("broadcast_start"),
        C.parse_iso(value["snapshot_time"]).alias("seen"), "offset", "partition", "value")
    sightings = (with_airing_key(sent).filter(F.col("seen").isNotNull())
                 .repartition(*AIRING_KEY)
                 .groupBy(*AIRING_KEY, "seen")
                 .agg(F.max_by(F.struct("broadcast_start", "value"), F.struct("offset", "partition")).alias("_l"))
                 # The JSON reader also takes single quotes; '$' writes the value in standard form.
                 .select(*AIRING_KEY, "seen", "_l.broadcast_start",
                         _canonical(POLL_FIELDS)(F.get_json_object("_l.value", "$")).alias("content")))
    by_time = Window.partitionBy(*AIRING_KEY).orderBy("seen")
    starts = ~F.col("content").eqNullSafe(F.lag("content").over(by_time))
    versions = (sightings.withColumn("_starts", starts.cast("int"))
                .withColumn("version", F.sum("_starts").over(by_time).cast("int"))
                .groupBy(*AIRING_KEY, "version")
                .agg(F.min("seen").alias("valid_from"), F.count("*").alias("sightings"),
                     F.min("broadcast_start").alias("broadcast_start"), F.min("content").alias("content")))
    by_version = Window.partitionBy(*AIRING_KEY).orderBy("version")
    return (versions.withColumns({"valid_to": F.lead("valid_from").over(by_version),
                                  "_before": F.lag("content").over(by_version)})
            .select("station_id", "step_id", "broadcast_start", "version", "valid_from", "valid_to", "sightings",
                    _changed_keys()("_before", "content").alias("changed"), "content"))
