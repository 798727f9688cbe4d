"""The whole application: from the poller's landed responses to the document index and back."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ondine.plans.reference_queries import OBSERVATIONS_CTE
from ondine.plans.streams import drain, landed
from ondine.session import scratch_path
from ondine.sources import tables as T
from ondine.streaming import jobs as J


def index_responses(spark: SparkSession, responses: str, stations: DataFrame, index: str, work: str,
                    echo: bool | Callable[[str], None] = False) -> None:
    """Collect all new responses, publish them to a topic and index the topic's new records.

    ``responses`` is a path of landed response files and ``index`` the day-partitioned index,
    which may hold documents already. ``work`` is this application's own folder, the same in
    every run: it holds the ``topic``, failed responses with their status (``failed``), records
    that can't be decoded (``rejects``) and the progress of both jobs. A run that was stopped
    goes on where it ended. Responses that land again, in any order, change nothing. ``echo``
    prints every enriched document.
    """
    topic = os.path.join(work, "topic")
    drain(J.publish_stream(spark, responses, stations, os.path.join(work, "publisher"), folder=topic,
                           failed_path=os.path.join(work, "failed"), trigger={"availableNow": True}))
    drain(J.index_stream(spark, topic, index, os.path.join(work, "rejects"), os.path.join(work, "indexer"), echo=echo))


def collect_to_index(spark: SparkSession, root: str) -> DataFrame:
    """The index after all landed responses have gone through collection, topic and enrichment."""
    base = scratch_path(spark, "collect_to_index")
    index = os.path.join(base, "index")
    J.seed_index(T.read_history(spark, root), index)
    index_responses(spark, landed(root, "responses"), T.read_stations(spark, root), index, base, echo=True)
    return T.read_index(spark, index).select(
        "doc_id", "snapshot_date", "station_id", "station_name", "step_id", "snapshot_time", "broadcast_start",
        "broadcast_end", "content_type", "station_brand", "episode_title", "track_title", "artist", "blank_title",
        "theme_count", "is_currently_live")


# ------------------------------------------------------------ reference SQL (DuckDB)

def _iso(instant: str) -> str:
    """SQL for an instant as UTC text, with a fraction only where it has one."""
    at = f"timezone('UTC', CAST({instant} AS TIMESTAMPTZ))"
    return (f"CASE WHEN epoch_us({at}) % 1000000 = 0 THEN strftime({at}, '%Y-%m-%dT%H:%M:%S+00:00') "
            f"ELSE strftime({at}, '%Y-%m-%dT%H:%M:%S.%f+00:00') END")


COLLECTED_INDEX_SQL = "WITH " + OBSERVATIONS_CTE + f""",
last_steps AS (
  SELECT *, replace(station_id, '_', ' ') AS spaced, {_iso("snapshot_time")} AS snapshot_text,
         {_iso("broadcast_start")} AS start_text, {_iso("broadcast_end")} AS end_text
  FROM observations
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_time ORDER BY step_pos DESC) = 1
),
collected AS (
  SELECT station_id || '_' || snapshot_text AS doc_id,
         CAST(timezone('UTC', CAST(snapshot_time AS TIMESTAMPTZ)) AS DATE) AS snapshot_date, station_id,
         array_to_string(list_transform(string_split(spaced, ''), lambda c, i:
           CASE WHEN i = 1 OR NOT regexp_matches(spaced[i - 1], '^\\p{{L}}$') THEN upper(c) ELSE lower(c) END), '') AS station_name,
         step_id, snapshot_text AS snapshot_time, start_text AS broadcast_start, end_text AS broadcast_end, content_type,
         CASE WHEN starts_with(station_id, 'LUMENDIRECT') THEN 'Lumen Direct'
              WHEN starts_with(station_id, 'LUMENSAVOIRS') THEN 'Lumen Savoirs'
              WHEN starts_with(station_id, 'LUMENFLASH') THEN 'Lumen Flash'
              WHEN starts_with(station_id, 'LUMENCLASSIQUE') THEN 'Lumen Classique'
              WHEN starts_with(station_id, 'ONDA') THEN 'Onda'
              WHEN starts_with(station_id, 'LUMENREGION') THEN 'Lumen Région'
              WHEN starts_with(station_id, 'RYTHME') THEN 'Rythme' END AS station_brand,
         episode_title, track_title, array_to_string(artists, ', ') AS artist, blank_title,
         CAST(len(themes) AS INTEGER) AS theme_count,
         broadcast_start <= last_steps.snapshot_time AND last_steps.snapshot_time <= broadcast_end AS is_currently_live
  FROM last_steps
)
SELECT doc_id, snapshot_date, station_id, station_name, step_id, snapshot_time, broadcast_start, broadcast_end,
       content_type, station_brand, episode_title, track_title, artist, blank_title, theme_count, is_currently_live
FROM snapshot_history WHERE doc_id NOT IN (SELECT doc_id FROM collected)
UNION ALL
SELECT doc_id, snapshot_date, station_id, station_name,
       {", ".join(f"CASE WHEN NOT (starts_with({c}, '%{{') AND ends_with({c}, '}}')) THEN {c} END" if c not in (
           "snapshot_time", "broadcast_start", "broadcast_end", "content_type", "station_brand") else c for c in (
           "step_id", "snapshot_time", "broadcast_start", "broadcast_end", "content_type", "station_brand",
           "episode_title", "track_title", "artist", "blank_title"))},
       theme_count, is_currently_live
FROM collected"""
