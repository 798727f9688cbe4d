"""Queries over the collector's landed grid responses."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine.operators import catalogue as CA
from ondine.operators import collect as CO
from ondine.operators import messages as M
from ondine.operators import monitoring as MO
from ondine.operators import schedule as P
from ondine.plans.reference_queries import OBSERVATIONS_CTE, TRIAGED_CTE
from ondine.session import scratch_path, scratch_tables
from ondine.sources import tables as T


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Full observations (with nested payload) of every usable response."""
    return CO.observations_full(T.read_responses(spark, root), T.read_stations(spark, root))


def triaged(spark: SparkSession, root: str) -> DataFrame:
    return CO.with_triage(CO.distinct_responses(T.read_responses(spark, root)))


def collect_observations(spark: SparkSession, root: str) -> DataFrame:
    return CO.collect_observations(T.read_responses(spark, root), T.read_stations(spark, root))


def triage_responses(spark: SparkSession, root: str) -> DataFrame:
    return CO.triage_responses(T.read_responses(spark, root))


def station_counts(spark: SparkSession, root: str) -> DataFrame:
    return MO.station_counts(collect_observations(spark, root))


def theme_coverage(spark: SparkSession, root: str) -> DataFrame:
    return MO.theme_coverage(collect_observations(spark, root))


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.encode_messages(observations(spark, root))


def collection_cycle_report(spark: SparkSession, root: str) -> DataFrame:
    return MO.collection_cycle_report(triaged(spark, root), collect_observations(spark, root))


def offline_stations(spark: SparkSession, root: str, as_of=None, window_s: int = 3600):
    return MO.offline_stations(triaged(spark, root), T.read_stations(spark, root), as_of, window_s)


def coverage_gaps(spark: SparkSession, root: str, threshold_s: float = 600) -> DataFrame:
    return MO.coverage_gaps(triaged(spark, root), threshold_s)


def activity_anomalies(spark: SparkSession, root: str) -> DataFrame:
    responses = CO.distinct_responses(T.read_responses(spark, root))
    return MO.activity_anomalies(responses, collect_observations(spark, root))


def default_sample_stations(spark: SparkSession, root: str, positions=(0, 1, 4)) -> list[str]:
    """Roster ids at the given poll positions (a handful of rows from a tiny table)."""
    rows = (T.read_stations(spark, root).filter(F.col("station_idx").isin(list(positions)))
            .orderBy("station_idx").select("station_id").collect())
    return [r[0] for r in rows]


def export_station_sample(spark: SparkSession, root: str, stations=None, n: int = 2) -> DataFrame:
    """First ``n`` observations of each chosen station (by snapshot time, then position)."""
    if stations is None:
        stations = default_sample_stations(spark, root)
    return M.first_observations(collect_observations(spark, root), stations, n)


def lookback_grid(spark: SparkSession, root: str, lookback_s: int = 3600) -> DataFrame:
    polls = (CO.distinct_responses(T.read_responses(spark, root))
             .filter(F.col("http_status") == 200).select("station_id", "polled_at"))
    return P.lookback_grid(polls, T.read_schedule(spark, root), lookback_s)


def write_catalogue(responses: DataFrame, path: str) -> None:
    """Write the catalogue that the responses name: one table per kind of object under ``path``
    (``show``, ``episode``, ``podcast``, ``track``, ``theme``, ``tag``, ``dossier``), and
    ``episode_links`` from episodes to their themes, tags and dossiers.

    ``path`` must not hold a catalogue yet; each run writes a new one.
    """
    usable = CO.explode_steps(CO.with_triage(CO.distinct_responses(responses)))
    with scratch_tables(responses.sparkSession, "catalogue_mentions") as keep:
        found = keep(CA.mentions(usable))
        objects = keep(CA.catalogue(found))
        for kind in CA.KINDS:
            objects.filter(F.col("kind") == kind).drop("kind").write.parquet(f"{path}/{kind}")
        CA.episode_links(found).write.parquet(f"{path}/episode_links")


def build_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The network's catalogue: shows, episodes, podcasts, tracks and the whole taxonomy."""
    path = scratch_path(spark, "catalogue")
    write_catalogue(T.read_responses(spark, root), path)
    kinds = [spark.read.parquet(f"{path}/{kind}").select(F.lit(kind).alias("kind"), "*") for kind in CA.KINDS]
    return functools.reduce(DataFrame.unionByName, kinds)


# ------------------------------------------------------------ reference SQL (DuckDB)

TRIAGE_SQL = "WITH " + TRIAGED_CTE + """
SELECT station_id, polled_at, cycle_id, http_status, status, counted_request,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(grid) ELSE 0 END AS INTEGER) AS n_steps
FROM triaged"""

OBSERVATIONS_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT cycle_id, station_id, snapshot_time, step_pos, step_id,
       array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substring(nm, i - 1, 1), '^\\p{L}$')
                             THEN upper(substring(nm, i, 1)) ELSE lower(substring(nm, i, 1)) END
                        FOR i IN range(1, length(nm) + 1)], '') AS station_name,
       broadcast_start, broadcast_end, content_type,
       is_local_station, lat, lon, episode_title, description, show_id, show_title,
       track_title, album, artists, blank_title, themes, has_podcast, is_current
FROM (SELECT *, replace(station_id, '_', ' ') AS nm FROM observations)"""

DOCUMENTS_PER_STATION_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT station_id, count(*) AS documents FROM observations GROUP BY ROLLUP (station_id)"""

THEME_TAGGING_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT count(*) AS documents, count(*) FILTER (WHERE len(themes) > 0) AS with_themes,
       sum(len(themes)) AS associations,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(themes) AS t FROM observations)) AS distinct_themes
FROM observations"""

CYCLE_COUNTERS_SQL = "WITH " + OBSERVATIONS_CTE + """,
per_cycle AS (SELECT cycle_id, count(*) AS stations_polled,
                     count(*) FILTER (WHERE counted_request) AS requests
              FROM triaged GROUP BY 1),
produced AS (SELECT cycle_id, count(DISTINCT station_id) AS stations_with_docs,
                    count(*) AS documents FROM observations GROUP BY 1)
SELECT p.cycle_id, stations_polled, COALESCE(stations_with_docs, 0) AS stations_with_docs,
       COALESCE(documents, 0) AS documents, requests,
       sum(requests) OVER (ORDER BY p.cycle_id) AS running_requests
FROM per_cycle p LEFT JOIN produced USING (cycle_id)"""

LOOKBACK_PAIRS_SQL = """
WITH polls AS (SELECT DISTINCT station_id, polled_at, CAST(floor(epoch(polled_at)) AS BIGINT) AS t
               FROM responses WHERE http_status = 200)
SELECT p.station_id, p.polled_at, s.start, s."end", s.step_id
FROM polls p JOIN schedule s
  ON p.station_id = s.station_id AND s.start <= p.t AND s."end" >= p.t - 3600"""

OFFLINE_STATIONS_SQL = "WITH " + TRIAGED_CTE + """,
ok AS (SELECT * FROM triaged WHERE status = 'ok'),
as_of_t AS (SELECT max(polled_at) AS t FROM responses)
SELECT s.station_id, count(ok.polled_at) AS ok_responses, max(ok.polled_at) AS last_ok,
       count(ok.polled_at) FILTER (WHERE ok.polled_at > (SELECT t FROM as_of_t) - INTERVAL 1 HOUR
                                   AND ok.polled_at <= (SELECT t FROM as_of_t)) = 0 AS offline
FROM (SELECT DISTINCT station_id FROM stations) s LEFT JOIN ok USING (station_id)
GROUP BY 1"""

GAPS_SQL = "WITH " + TRIAGED_CTE + """,
ok AS (SELECT station_id, polled_at,
              lead(polled_at) OVER (PARTITION BY station_id ORDER BY polled_at) AS nxt
       FROM triaged WHERE status = 'ok')
SELECT station_id, polled_at AS gap_start, nxt AS gap_end,
       (epoch_us(nxt) - epoch_us(polled_at)) / 1e6 AS gap_s
FROM ok WHERE (epoch_us(nxt) - epoch_us(polled_at)) / 1e6 > 600"""



def polling_budget(spark: SparkSession, root: str, every=(1, 2, 3, 6, 12, 24), quota: int = 1000) -> DataFrame:
    """Requests per day against the quota, and airings missed, if only each m-th cycle polled."""
    return MO.polling_budget(CO.distinct_responses(T.read_responses(spark, root)), observations(spark, root), every, quota)


# ------------------------------------------------------------------ jobs that write

def write_observations(spark: SparkSession, root: str, observations_path: str,
                       triage_path: str) -> int:
    """Collect observations into a table partitioned by snapshot date, and record every
    failed or empty response with its status. Rows already written are skipped, so a
    rerun over the same responses leaves both tables unchanged. Returns rows added."""
    from ondine.sources import sinks
    t = triaged(spark, root)
    sinks.append_new(CO.failed_responses(t), triage_path, ["station_id", "polled_at"])
    obs = collect_observations(spark, root).withColumn("snapshot_date", F.to_date("snapshot_time"))
    return sinks.append_new(obs, observations_path, ["station_id", "snapshot_time", "step_pos"])


def write_station_sample(spark: SparkSession, root: str, path: str, stations=None,
                         n: int = 2) -> None:
    """Write the first ``n`` observations of the chosen stations as one JSON-lines file."""
    from ondine.sources import sinks
    if stations is None:
        stations = default_sample_stations(spark, root)
    obs = CO.observations_full(T.read_responses(spark, root), T.read_stations(spark, root))
    w = M.first_observations(obs, stations, n).drop("step_id", "content_type")
    sample = w.join(obs.select("station_id", "snapshot_time", "step_pos", "step_id",
                               "content_type", "station_name", "episode_title",
                               "track_title", "blank_title", "themes"),
                    ["station_id", "snapshot_time", "step_pos"])
    sinks.write_json_lines(sample.orderBy("station_id", "rank"), path)


def publish(spark: SparkSession, root: str, topic: str | None = None, path: str | None = None,
            kafka_options: dict | None = None) -> None:
    """One collection cycle over landed responses: triage, normalise, encode, publish to a
    Kafka topic keyed by station (or to a folder with the same columns), each poll's
    messages in step order."""
    from ondine.sources import sinks
    msgs = M.encode_messages(observations(spark, root))
    ordered = msgs.repartition("key", "snapshot_time").sortWithinPartitions("key", "snapshot_time", "step_pos")
    sinks.write_topic(ordered, topic, path, kafka_options)

HOUR_ANOMALIES_SQL = "WITH " + OBSERVATIONS_CTE + """,
hours AS (SELECT DISTINCT station_id, date_trunc('hour', polled_at) AS hour_start FROM resp),
docs AS (SELECT station_id, date_trunc('hour', snapshot_time) AS hour_start, count(*) AS n
         FROM observations GROUP BY 1, 2),
h AS (SELECT hours.station_id, hours.hour_start, COALESCE(docs.n, 0) AS documents
      FROM hours LEFT JOIN docs USING (station_id, hour_start)),
st AS (SELECT station_id, avg(documents) AS mean, stddev_pop(documents) AS std FROM h GROUP BY 1)
SELECT h.station_id, hour_start, documents, mean, std, (documents - mean) / std AS z
FROM h JOIN st USING (station_id) WHERE std > 0 AND abs((documents - mean) / std) >= 3"""

FIRST_OBSERVATIONS_SQL = "WITH " + OBSERVATIONS_CTE + """,
chosen AS (SELECT station_id FROM stations WHERE station_idx IN (0, 1, 4))
SELECT station_id, rank, snapshot_time, step_pos, step_id, content_type FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY snapshot_time, step_pos)
                 AS INTEGER) AS rank
  FROM observations WHERE station_id IN (SELECT station_id FROM chosen)) WHERE rank <= 2"""
