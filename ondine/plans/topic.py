"""Queries over the landed topic records and the index built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine.operators import collect as CO
from ondine.operators import documents as D
from ondine.operators import index as I
from ondine.operators import monitoring as MO
from ondine.operators import search as SE
from ondine.operators import upkeep as U
from ondine.plans.airings import airings, documents, saved_airings
from ondine.plans.reference_queries import DECODED_RECORDS_CTE, DOCUMENTS_CTE
from ondine.session import scratch_tables
from ondine.sources import sinks
from ondine.sources import tables as T


def _records(spark, root):
    return I.distinct_records(T.read_messages(spark, root))


def enrich_observations(spark: SparkSession, root: str) -> DataFrame:
    return documents(spark, root).select(
        "partition", "offset", "doc_id", "station_id", F.col("step_id_out").alias("step_id"),
        F.col("content_type_out").alias("content_type"), "event_time", "snapshot_date",
        F.col("broadcast_start_time").alias("start_time"),
        F.col("broadcast_end_time").alias("end_time"), "is_currently_live", "theme_count",
        "theme_categories", "station_brand", "artist", "album", "release_year")


def index_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The index after the upsert (every stored column is kept by :func:`write_index`;
    this view shows the identifying and derived ones)."""
    return I.index_snapshots(T.read_messages(spark, root), T.read_history(spark, root)).select(
        "doc_id", "snapshot_date", "station_id", "step_id", "snapshot_time", "event_time",
        "content_type", "station_brand", "theme_count", "theme_categories",
        "is_currently_live", "episode_title", "track_title", "artist")


def reindex_days(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The index after rebuilding ``days`` from the topic (see :func:`rebuild_days`)."""
    return I.reindex_days(T.read_messages(spark, root), T.read_history(spark, root), days).select(
        "doc_id", "snapshot_date", "station_id", "snapshot_time", "content_type", "station_brand")


def payload_audit(spark: SparkSession, root: str) -> DataFrame:
    return MO.payload_audit(T.read_messages(spark, root))


def rejects_report(spark: SparkSession, root: str) -> DataFrame:
    return MO.rejects_report(I.distinct_records(I.with_decoded(T.read_messages(spark, root))))


def topic_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return MO.topic_duplicates(T.read_messages(spark, root))


def late_records(spark: SparkSession, root: str, limit_s: float = 600) -> DataFrame:
    return MO.late_records(documents(spark, root), limit_s)


def snapshot_loss(spark: SparkSession, root: str) -> DataFrame:
    return MO.snapshot_loss(documents(spark, root))


def unknown_stations(spark: SparkSession, root: str) -> DataFrame:
    return MO.unknown_stations(CO.distinct_responses(T.read_responses(spark, root)),
                               _records(spark, root), T.read_stations(spark, root))


def new_podcast_episodes(spark: SparkSession, root: str) -> DataFrame:
    return MO.new_podcast_episodes(documents(spark, root))


def with_lateness(spark: SparkSession, root: str, delay_s: int = 600) -> DataFrame:
    """Records kept under a ``delay_s`` watermark replayed in arrival order, and one row per
    partition without an offset that counts those dropped (``dropped``; null for records)."""
    flagged = MO.with_lateness(documents(spark, root), delay_s)
    kept = flagged.filter(~F.col("dropped")).select(
        "partition", "offset", "station_id", "snapshot_time", "event_time", "timestamp", "watermark")
    return kept.unionByName(MO.lateness_summary(flagged).select("partition", "dropped"), allowMissingColumns=True)


def analyze_text(spark: SparkSession, root: str) -> DataFrame:
    return SE.analyze_text(airings(spark, root))


def search_shows(spark: SparkSession, root: str, terms=("Climat", "forêt"), k: int = 10):
    return SE.search_shows(saved_airings(spark, root), terms, k)


def highlight_matches(spark: SparkSession, root: str, terms=("Climat", "forêt"), k: int = 10):
    return SE.highlight_matches(saved_airings(spark, root), terms, k)


# --------------------------------------------------------------------- stored index

def history(spark: SparkSession, root: str) -> DataFrame:
    return T.read_history(spark, root)


def count_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.count_documents(history(spark, root))


def top_terms(spark: SparkSession, root: str, field: str = "station_brand", size: int = 10):
    return D.top_terms(history(spark, root), field, size)


def count_existing(spark: SparkSession, root: str, field: str = "location") -> DataFrame:
    return D.count_existing(history(spark, root), field)


def index_overview(spark: SparkSession, root: str) -> DataFrame:
    return D.index_overview(history(spark, root))


def recent_documents(spark: SparkSession, root: str, as_of=None, span_s: int = 300):
    return D.recent_documents(history(spark, root), as_of, span_s).select(
        "doc_id", "event_time", "station_id", "content_type", "station_brand")


def brand_documents(spark: SparkSession, root: str, value: str = "Lumen Région"):
    return D.brand_documents(history(spark, root), value).select(
        "doc_id", "station_id", "station_brand", "event_time")


def latest_documents(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return D.latest_documents(history(spark, root), n).select(
        "rank", "doc_id", "event_time", "station_id")


def retain_days(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    return D.retain_days(history(spark, root), as_of, days).select(
        "doc_id", "snapshot_date", "station_id", "snapshot_time")


def index_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return D.index_daily_counts(history(spark, root))


def refresh_dashboard(spark: SparkSession, root: str, as_of=None, span_s: int = 900, stations=(), types=(), themes=()):
    """All panels of the live dashboard, from the days of the index that the span touches."""
    return D.dashboard_panels(history(spark, root), as_of, span_s, stations, types, themes)


def backfill_index(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents with their derived fields under today's rules (written by
    :func:`backfill_days`)."""
    return U.with_derived_fields(history(spark, root)).select(
        "doc_id", "snapshot_date", *U.derived_fields(), "changed")


def backfill_days(spark: SparkSession, path: str) -> list:
    """Recompute the derived fields of the day-partitioned index at ``path``.

    Only days with a changed document are rewritten; returns them.
    """
    updated = U.with_derived_fields(T.read_versions(spark, path))
    days = [r[0] for r in updated.where("changed").select("snapshot_date").distinct().collect()]
    if days:
        dated = F.col("snapshot_date").isin([d for d in days if d is not None])
        rows = updated.where(dated | F.col("snapshot_date").isNull() if None in days else dated).drop("changed")
        with scratch_tables(spark, "backfill") as keep:
            sinks.overwrite_days(keep(rows), path)
    return days


def _compared(spark: SparkSession, root: str) -> DataFrame:
    fresh = I.as_index_document(I.latest_documents(T.read_messages(spark, root)))
    return U.compare_with_topic(fresh, history(spark, root))


def reconcile_index(spark: SparkSession, root: str) -> DataFrame:
    """Per day, documents of the index that are missing, outdated or without a source record."""
    return U.daily_findings(_compared(spark, root))


def write_findings(spark: SparkSession, root: str, path: str) -> None:
    """Write the id of every missing, outdated or orphaned document with its finding."""
    _compared(spark, root).where("finding <> 'current'").select(
        "doc_id", F.coalesce("expected_date", "stored_date").alias("snapshot_date"), "finding").write.parquet(path)


# ------------------------------------------------------------ reference SQL (DuckDB)

COUNT_DOCUMENTS_SQL = "SELECT count(*) AS documents FROM snapshot_history"

TOP_BRANDS_SQL = """
SELECT station_brand AS term, count(*) AS doc_count FROM snapshot_history
WHERE station_brand IS NOT NULL GROUP BY 1 ORDER BY doc_count DESC, term LIMIT 10"""

DOCUMENTS_WITH_LOCATION_SQL = """
SELECT 'location' AS field, count(location) AS documents FROM snapshot_history"""

INDEX_OVERVIEW_SQL = """
WITH ct AS (SELECT 'content_type' AS facet, content_type AS term, count(*) AS doc_count
            FROM snapshot_history WHERE content_type IS NOT NULL GROUP BY 2
            ORDER BY doc_count DESC, term LIMIT 10),
     br AS (SELECT 'station_brand' AS facet, station_brand AS term, count(*) AS doc_count
            FROM snapshot_history WHERE station_brand IS NOT NULL GROUP BY 2
            ORDER BY doc_count DESC, term LIMIT 10)
SELECT * FROM ct UNION ALL SELECT * FROM br
UNION ALL SELECT 'location', NULL, count(location) FROM snapshot_history"""

RECENT_DOCUMENTS_SQL = """
SELECT doc_id, event_time, station_id, content_type, station_brand FROM snapshot_history
WHERE event_time >= (SELECT max(event_time) FROM snapshot_history) - INTERVAL 5 MINUTE"""

BRAND_DOCUMENTS_SQL = """
SELECT doc_id, station_id, station_brand, event_time FROM snapshot_history
WHERE station_brand = 'Lumen Région'"""

LATEST_DOCUMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, doc_id) AS INTEGER) AS rank,
       doc_id, event_time, station_id
FROM snapshot_history ORDER BY event_time DESC, doc_id LIMIT 5"""

RETAINED_DAYS_SQL = """
SELECT doc_id, snapshot_date, station_id, snapshot_time FROM snapshot_history
WHERE snapshot_date > (SELECT max(snapshot_date) FROM snapshot_history) - INTERVAL 7 DAY"""

INDEX_DAILY_COUNTS_SQL = """
SELECT snapshot_date, station_brand, count(*) AS documents,
       count(DISTINCT station_id) AS stations,
       count(*) FILTER (WHERE content_type = 'show') AS shows,
       count(*) FILTER (WHERE content_type = 'music') AS music,
       count(*) FILTER (WHERE content_type = 'blank') AS blanks,
       count(location) AS with_location
FROM snapshot_history GROUP BY 1, 2"""

ENRICHED_RECORDS_SQL = "WITH " + DOCUMENTS_CTE + """
SELECT "partition", "offset", doc_id, station_id, step_id, content_type, event_time,
       snapshot_date, start_time, end_time, is_currently_live,
       CAST(len(themes) AS INTEGER) AS theme_count,
       list_distinct_ordered AS theme_categories,
       CASE WHEN starts_with(station_id, 'LUMENDIRECT') THEN 'Lumen Direct'
            WHEN starts_with(station_id, 'LUMENSAVOIRS') THEN 'Lumen Savoirs'
            WHEN starts_with(station_id, 'LUMENFLASH') THEN 'Lumen Flash'
            WHEN starts_with(station_id, 'LUMENCLASSIQUE') THEN 'Lumen Classique'
            WHEN starts_with(station_id, 'ONDA') THEN 'Onda'
            WHEN starts_with(station_id, 'LUMENREGION') THEN 'Lumen Région'
            WHEN starts_with(station_id, 'RYTHME') THEN 'Rythme' END AS station_brand,
       COALESCE(raw_group, CASE WHEN artists_type = 'ARRAY' THEN array_to_string(artists, ', ')
                                ELSE json_extract_string(artists_json, '$') END) AS artist,
       album,
       CASE WHEN regexp_full_match(raw_year, '[0-9]+') THEN TRY_CAST(raw_year AS INTEGER) END
         AS release_year
FROM (SELECT *, list_filter(cats, lambda x, i: list_position(cats, x) = i) AS list_distinct_ordered
      FROM (SELECT *, list_transform(themes, lambda t: split_part(t, '/', 1)) AS cats FROM docs))"""

REJECTED_RECORDS_SQL = "WITH " + DECODED_RECORDS_CTE + """
SELECT "partition", reason, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM decoded WHERE reason IS NOT NULL GROUP BY 1, 2"""

TOPIC_REPEATS_SQL = """
WITH offs AS (SELECT DISTINCT ON ("partition", "offset") * FROM messages),
rows_ AS (SELECT "partition", count(*) AS rows FROM messages GROUP BY 1),
o AS (SELECT "partition", count(*) AS offsets FROM offs GROUP BY 1),
firsts AS (SELECT "partition", value, min("offset") AS first_offset FROM offs
           WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT f."partition", count(*) AS resent FROM offs f JOIN firsts m
        ON f."partition" = m."partition" AND f.value = m.value AND f."offset" > m.first_offset
      GROUP BY 1)
SELECT rows_."partition", rows, offsets, rows - offsets AS repeated_rows,
       COALESCE(resent, 0) AS resent
FROM rows_ JOIN o USING ("partition") LEFT JOIN r USING ("partition")"""

LATE_RECORDS_SQL = "WITH " + DOCUMENTS_CTE + """
SELECT station_id, snapshot_date, count(*) AS records,
       count(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(snapshot_ts)) / 1e6 > 600) AS late,
       max((epoch_us("timestamp") - epoch_us(snapshot_ts)) / 1e6) AS max_delay_s
FROM docs GROUP BY 1, 2"""

SNAPSHOT_LOSS_SQL = "WITH " + DOCUMENTS_CTE + """,
o AS (SELECT DISTINCT station_id, snapshot_date, snapshot_time, step_id, broadcast_start FROM docs)
SELECT station_id, snapshot_date, count(*) AS observations,
       count(DISTINCT station_id || '_' || snapshot_time) AS snapshots,
       count(*) - count(DISTINCT station_id || '_' || snapshot_time) AS lost,
       (count(*) - count(DISTINCT station_id || '_' || snapshot_time)) / count(*) AS loss_rate
FROM o GROUP BY 1, 2"""

UNKNOWN_STATIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (station_id, polled_at) station_id, polled_at AS t FROM responses),
m AS (SELECT DISTINCT ON ("partition", "offset") "key" AS station_id, "timestamp" AS t
      FROM messages WHERE "key" IS NOT NULL),
u AS (SELECT station_id, t, 1 AS r, 0 AS m FROM r UNION ALL SELECT station_id, t, 0, 1 FROM m)
SELECT station_id, sum(r) AS responses, sum(m) AS messages, min(t) AS first_seen,
       max(t) AS last_seen
FROM u WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY 1"""

FIRST_PODCAST_SIGHTINGS_SQL = "WITH " + DOCUMENTS_CTE + """
SELECT podcast_id AS episode_id, station_id, step_id, snapshot_ts AS first_seen,
       podcast_duration AS duration, to_timestamp(podcast_created) AS created_at,
       podcast_audio_url AS audio_url
FROM (SELECT *, row_number() OVER (PARTITION BY podcast_id
                                   ORDER BY snapshot_ts, "partition", "offset") AS rn
      FROM docs WHERE podcast_id IS NOT NULL) WHERE rn = 1"""


# ------------------------------------------------------------------ jobs that write

def write_index(spark: SparkSession, root: str, index_path: str, rejects_path: str) -> None:
    """Upsert the topic's documents into the day-partitioned index at ``index_path``.

    New versions are appended; :func:`ondine.sources.tables.read_index` reads the latest of
    each document. Rejected records are merged into ``rejects_path`` by (partition, offset).
    Running it twice leaves both unchanged for readers.
    """
    decoded = I.with_decoded(T.read_messages(spark, root))
    bad = (decoded.filter(F.col("reason").isNotNull())
           .select("partition", "offset", "key", "value", "timestamp", "reason")
           .withColumn("snapshot_date", F.to_date("timestamp")))
    sinks.append_new(bad, rejects_path, ["partition", "offset"])
    sinks.append_versions(I.as_stored_document(I.latest_per_doc(I.enrich(decoded))), index_path)


def rebuild_days(spark: SparkSession, root: str, index_path: str, days=None) -> list:
    """Rebuild ``days`` of the index at ``index_path`` from the topic (other days untouched)."""
    docs = I.as_stored_document(I.latest_documents(T.read_messages(spark, root)))
    if days is None:
        days = [r[0] for r in docs.select("snapshot_date").distinct().collect()]
    sinks.replace_days(docs, index_path, list(days))
    return list(days)



# Latest record per document id among accepted records, as stored index columns.
_NEW_DOCS_CTE = DOCUMENTS_CTE + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id
                                              ORDER BY "offset" DESC, "partition" DESC) AS rn
                 FROM docs) WHERE rn = 1
),
new_docs AS (
  SELECT doc_id, snapshot_date, station_id,
         CASE WHEN starts_with(step_id, '%{') AND ends_with(step_id, '}') THEN NULL
              ELSE step_id END AS step_id,
         snapshot_time, event_time, content_type,
         CASE WHEN starts_with(station_id, 'LUMENDIRECT') THEN 'Lumen Direct'
              WHEN starts_with(station_id, 'LUMENSAVOIRS') THEN 'Lumen Savoirs'
              WHEN starts_with(station_id, 'LUMENFLASH') THEN 'Lumen Flash'
              WHEN starts_with(station_id, 'LUMENCLASSIQUE') THEN 'Lumen Classique'
              WHEN starts_with(station_id, 'ONDA') THEN 'Onda'
              WHEN starts_with(station_id, 'LUMENREGION') THEN 'Lumen Région'
              WHEN starts_with(station_id, 'RYTHME') THEN 'Rythme' END AS station_brand,
         CAST(len(themes) AS INTEGER) AS theme_count,
         list_filter(cats, lambda x, i: list_position(cats, x) = i) AS theme_categories,
         is_currently_live, episode_title, track_title,
         COALESCE(raw_group, CASE WHEN artists_type = 'ARRAY' THEN array_to_string(artists, ', ')
                                  ELSE json_extract_string(artists_json, '$') END) AS artist
  FROM (SELECT *, list_transform(themes, lambda t: split_part(t, '/', 1)) AS cats FROM latest)
)"""

UPSERTED_INDEX_SQL = "WITH " + _NEW_DOCS_CTE + """
SELECT doc_id, snapshot_date, station_id, step_id, snapshot_time, event_time, content_type,
       station_brand, theme_count, theme_categories, is_currently_live, episode_title,
       track_title, artist
FROM snapshot_history WHERE doc_id NOT IN (SELECT doc_id FROM new_docs)
UNION ALL
SELECT doc_id, snapshot_date, station_id, step_id, snapshot_time, event_time, content_type,
       station_brand, theme_count, theme_categories, is_currently_live, episode_title,
       track_title, artist
FROM new_docs"""

REBUILT_DAYS_SQL = "WITH " + _NEW_DOCS_CTE + """
SELECT doc_id, snapshot_date, station_id, snapshot_time, content_type, station_brand
FROM snapshot_history WHERE snapshot_date NOT IN (SELECT snapshot_date FROM new_docs)
UNION ALL
SELECT doc_id, snapshot_date, station_id, snapshot_time, content_type, station_brand FROM new_docs"""

PAYLOAD_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON ("partition", "offset") value FROM messages WHERE value IS NOT NULL),
v AS (SELECT value,
        CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_keys(value) END AS k
      FROM r),
t AS (SELECT value, k,
        CASE WHEN k IS NULL THEN 'invalid'
             WHEN json_type(json_extract(value, '$.content_type')) = 'VARCHAR'
             THEN json_extract_string(value, '$.content_type') END AS content_type
      FROM v)
SELECT content_type, count(*) AS records, sum(octet_length(encode(value))) AS total_bytes,
       max(octet_length(encode(value))) AS max_bytes, avg(len(k)) AS avg_fields
FROM t GROUP BY 1"""
