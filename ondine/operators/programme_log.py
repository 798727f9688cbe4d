"""A gapless log of what each station broadcast, second by second.

Airings overlap, leave holes and are cut short by others. The log gives each second one owner:
the airing that started last, else the planned step that started last, else nobody.

Stations' days are worked on apart from each other: each hour of a station is one small group,
and rows are joined up again by the start of the next one.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine import schemas
from ondine.functions import columns as C
from ondine.operators.sequences import with_next

HOUR = 3600
_OWNER = ["source", "step_id", "content_type", "title"]


def planned_steps(schedule: DataFrame) -> DataFrame:
    """Planned grid rows with the content type and title that the collector would give them."""
    keys = F.map_keys(F.from_json("step", "map<string,string>"))
    parsed = schedule.withColumns({"_keys": keys, "_s": F.from_json("step", schemas.STEP)})
    is_show, is_music = C.has_key("_keys", "diffusion"), C.has_key("_keys", "track")
    title = (F.when(is_show, F.col("_s.diffusion.title")).when(is_music, F.col("_s.track.title"))
             .when(C.has_key("_keys", "title"), F.col("_s.title")).otherwise("Unknown"))
    return parsed.select(
        "station_id", F.col("start").alias("first"), F.col("end").alias("last"),
        F.lit("planned").alias("source"), F.when(F.col("step_id") != "", F.col("step_id")).alias("step_id"),
        F.when(is_show, "show").when(is_music, "music").otherwise("blank").alias("content_type"),
        C.scrub_placeholder(title).alias("title"), F.col("step").alias("text"))


def _take_overs():
    """The function that finds the owners in one group; workers needn't have this package."""
    def owners(hour: pd.DataFrame) -> pd.DataFrame:
        """The rows of one station and hour at the seconds where they take over.

        The best row among those that cover a second owns it. The second before the hour is looked
        at too, so that a row that goes on isn't reported again.
        """
        hour = hour.assign(_rank=hour["source"].map({"aired": 0, "planned": 1, "unknown": 2}),
                           _first=-hour["first"], _last=-hour["last"])
        hour = hour.sort_values(["_rank", "_first", "step_id", "_last", "text"], na_position="last",
                                ignore_index=True)
        begin = int(hour["hour"].iloc[0]) * HOUR
        earliest = max(begin - 1, int(hour["log_start"].iloc[0]))
        firsts, lasts = hour["first"].clip(lower=earliest).tolist(), hour["last"].tolist()
        arriving = sorted(range(len(hour)), key=firsts.__getitem__, reverse=True)
        moments = sorted({t for t in [*firsts, *(last + 1 for last in lasts)] if t < begin + HOUR})
        covering, taken, at, owner = [], [], [], None
        for moment in moments:
            while arriving and firsts[arriving[-1]] <= moment:
                heapq.heappush(covering, arriving.pop())
            while covering and lasts[covering[0]] < moment:
                heapq.heappop(covering)
            best = covering[0] if covering else None
            if best is not None and best != owner and moment >= begin:
                taken.append(best)
                at.append(moment)
            owner = best
        return hour.loc[taken, ["station_id", *_OWNER, "log_end"]].assign(at=at)
    return owners


def programme_log(airings: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per longest run of seconds with the same owner, from ``from_time`` to ``to_time``,
    both included.

    A station's log spans the seconds that its airings cover; stations without an airing that
    has both bounds have none. Fractions of seconds are cut. Rows that end before they start
    cover nothing. Among rows with one start, the least step id wins (null last), then the latest
    end, then the least text.
    """
    aired = airings.select(
        "station_id", F.unix_seconds("start_time").alias("first"), F.unix_seconds("end_time").alias("last"),
        F.lit("aired").alias("source"), "step_id", "content_type", "title", F.col("start_key").alias("text"))
    aired = aired.filter("first <= last")
    bounds = aired.groupBy("station_id").agg(F.min("first").alias("log_start"), F.max("last").alias("log_end"))
    nobody = bounds.select("station_id", F.col("log_start").alias("first"), F.col("log_end").alias("last"),
                           F.lit("unknown").alias("source"))
    rows = (aired.unionByName(planned_steps(schedule).filter("first <= last"))
            .unionByName(nobody, allowMissingColumns=True)
            .join(bounds, "station_id")
            .filter("first <= log_end and last >= log_start"))
    # Rows also go to the hour of the second behind their last one, where the next owner starts.
    hours = F.sequence(F.floor(F.greatest("first", "log_start") / HOUR),
                       F.floor((F.least("last", "log_end") + 1) / HOUR))
    taken = (rows.withColumn("hour", F.explode(hours)).groupBy("station_id", "hour")
             .applyInPandas(_take_overs(), "station_id string, source string, step_id string, content_type string, "
                                     "title string, log_end long, at long")
             .filter("at <= log_end"))
    runs = with_next(taken, ["station_id"], [F.col("at")], F.col("at"), F.floor(F.col("at") / (24 * HOUR)), ["at"])
    return runs.select("station_id", F.timestamp_seconds("at").alias("from_time"),
                       F.timestamp_seconds(F.coalesce(F.col("next_at") - 1, "log_end")).alias("to_time"), *_OWNER)
