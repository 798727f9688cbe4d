"""Queries over airings derived from the topic: what aired, when, and how it splits.

Each function reads the tables under ``root`` and returns a DataFrame. Airings are
derived from the topic records (decode, enrich, collapse repeated sightings); at scale
the airings table would be materialised once and shared by these reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine.operators import airing_stats as S
from ondine.operators import airings as A
from ondine.operators import history as H
from ondine.operators import index as I
from ondine.operators import programme_log as L
from ondine.operators import schedule as P
from ondine.operators import transitions as TR
from ondine.plans.reference_queries import AIRINGS_CTE
from ondine.session import checkpoint_root
from ondine.sources import tables as T


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, enriched topic records (one per distinct record)."""
    return I.documents(T.read_messages(spark, root))


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, enriched topic records, copies included."""
    return I.enrich(I.with_decoded(T.read_messages(spark, root)))


def airings(spark: SparkSession, root: str) -> DataFrame:
    """One row per airing with its latest content and sightings."""
    return A.distinct_broadcasts(_sightings(spark, root))


def saved_airings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The airings, written once to the checkpoint folder for a report that reads them
    several times."""
    checkpoint_root(spark)
    return airings(spark, root).select(*columns or ["*"]).checkpoint()


def write_airings(spark: SparkSession, root: str, path: str) -> None:
    """Materialise the airings table once, partitioned by the day of its start (or of
    its first sighting when the start is unknown).

    The reports in ``operators.airing_stats``, ``operators.themes`` and
    ``operators.transitions`` take any airings DataFrame, so at scale they run from
    ``spark.read.parquet(path)`` instead of re-deriving airings from the topic each time.
    Days present in the result are rewritten whole; other days stay as they are.
    """
    from ondine.sources import sinks
    a = airings(spark, root).withColumn(
        "start_date", F.to_date(F.coalesce("start_time", "first_seen")))
    sinks.overwrite_days(a, path, "start_date")


def distinct_broadcasts(spark: SparkSession, root: str) -> DataFrame:
    return airings(spark, root).select(*A.BROADCAST_COLUMNS)


def _airings_at(spark: SparkSession, root: str, as_of) -> tuple:
    """Airings and the instant to look at: ``as_of``, or else the middle of the topic's time."""
    if as_of is not None:
        return airings(spark, root), as_of
    checkpoint_root(spark)
    seen = A.distinct_broadcasts(_sightings(spark, root), keep_all=True).checkpoint()
    return A.identified(seen), A.default_as_of(seen)


def live_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    found, as_of = _airings_at(spark, root, as_of)
    return A.live_at(found, as_of).select(
        "station_id", "step_id", "start_time", "end_time", "content_type", "title")


def now_playing(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    found, as_of = _airings_at(spark, root, as_of)
    return A.now_playing(found, as_of).select(
        "station_id", "step_id", "start_time", "end_time", "content_type", "title", "themes")


def music_now(spark: SparkSession, root: str, as_of=None, prefix: str = "ONDA") -> DataFrame:
    """What plays now on the music network's stations (ids starting with ``prefix``)."""
    found, as_of = _airings_at(spark, root, as_of)
    now = A.now_playing(found, as_of)
    return now.filter(F.col("station_id").startswith(prefix) & (F.col("content_type") == "music")) \
              .select("station_id", F.col("title").alias("track_title"), "artists", "album",
                      "start_time")


def station_map(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every local station with coordinates and what it airs at ``as_of`` (if anything)."""
    found, as_of = _airings_at(spark, root, as_of)
    now = A.now_playing(found, as_of).select(
        "station_id", "step_id", "content_type", "title", "start_time")
    local = (T.read_stations(spark, root).filter(F.col("station_group") == "local")
             .select("station_id", "lat", "lon").dropDuplicates(["station_id"]))
    return local.join(now, "station_id", "left")


def station_content_mix(spark: SparkSession, root: str) -> DataFrame:
    return S.station_content_mix(airings(spark, root))


def schedule_histogram(spark: SparkSession, root: str, interval_s: int = 3600) -> DataFrame:
    return S.schedule_histogram(saved_airings(spark, root, "start_time", "content_type"), interval_s)


def broadcast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return S.broadcast_metrics(airings(spark, root))


def music_talk_ratio(spark: SparkSession, root: str) -> DataFrame:
    return S.music_talk_ratio(airings(spark, root))


def geo_distribution(spark: SparkSession, root: str) -> DataFrame:
    return S.geo_distribution(airings(spark, root), T.read_stations(spark, root))


def podcast_availability(spark: SparkSession, root: str) -> DataFrame:
    return S.podcast_availability(airings(spark, root))


def top_shows_per_station(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return S.top_shows_per_station(airings(spark, root), k)


def station_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return S.station_daily_report(airings(spark, root))


def artist_plays(spark: SparkSession, root: str) -> DataFrame:
    return S.artist_plays(airings(spark, root))


def approx_distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_artists(airings(spark, root))


def top_tracks(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return S.top_tracks(airings(spark, root), k)


def duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.duration_quantiles(airings(spark, root))


def filter_facets(spark: SparkSession, root: str, stations=(), types=("show",),
                  themes=("musique",)) -> DataFrame:
    return S.filter_facets(airings(spark, root), stations, types, themes).select(
        "station_id", "step_id", "start_time", "content_type", "themes")


def next_content_transitions(spark: SparkSession, root: str) -> DataFrame:
    return TR.next_content_transitions(airings(spark, root))


def next_content_forecast(spark: SparkSession, root: str) -> DataFrame:
    return TR.next_content_forecast(saved_airings(spark, root))


def schedule_adherence(spark: SparkSession, root: str) -> DataFrame:
    return P.schedule_adherence(airings(spark, root), T.read_schedule(spark, root))


def airing_history(spark: SparkSession, root: str) -> DataFrame:
    """Each version of each airing's published data, with the time it held and what changed."""
    return H.airing_history(I.with_decoded(T.read_messages(spark, root)))


def programme_log(spark: SparkSession, root: str) -> DataFrame:
    """What each station broadcast, as one log without overlaps or holes."""
    aired = saved_airings(spark, root, "station_id", "step_id", "start_key", "start_time", "end_time",
                          "content_type", "title")
    return L.programme_log(aired, T.read_schedule(spark, root))


# ------------------------------------------------------------ reference SQL (DuckDB)

AIRINGS_SQL = "WITH " + AIRINGS_CTE + """
SELECT station_id, step_id, start_time, end_time, content_type, title, show_title, themes,
       has_podcast, artists, album, is_local_station, duration_s, first_seen, last_seen,
       sightings
FROM airings"""

AIRING_METRICS_SQL = "WITH " + AIRINGS_CTE + """
SELECT station_id, count(*) AS airings, count(*) FILTER (WHERE content_type = 'show') AS shows,
       avg(duration_s) AS avg_duration_s
FROM airings GROUP BY 1"""

MUSIC_TALK_SQL = "WITH " + AIRINGS_CTE + """
SELECT station_id,
  count(*) FILTER (WHERE content_type = 'music') AS music,
  count(*) FILTER (WHERE content_type = 'show') AS talk,
  count(*) FILTER (WHERE content_type = 'blank') AS blank,
  COALESCE(sum(duration_s) FILTER (WHERE content_type = 'music'), 0) AS music_s,
  COALESCE(sum(duration_s) FILTER (WHERE content_type = 'show'), 0) AS talk_s,
  COALESCE(sum(duration_s) FILTER (WHERE content_type = 'blank'), 0) AS blank_s,
  CASE WHEN count(*) FILTER (WHERE content_type = 'show') = 0 THEN NULL
       ELSE count(*) FILTER (WHERE content_type = 'music')
            / count(*) FILTER (WHERE content_type = 'show') END AS count_ratio,
  CASE WHEN COALESCE(sum(duration_s) FILTER (WHERE content_type = 'show'), 0) = 0 THEN NULL
       ELSE COALESCE(sum(duration_s) FILTER (WHERE content_type = 'music'), 0)
            / sum(duration_s) FILTER (WHERE content_type = 'show') END AS airtime_ratio
FROM airings GROUP BY 1"""

CONTENT_MIX_SQL = "WITH " + AIRINGS_CTE + """,
c AS (SELECT station_id, content_type, count(*) AS airings, grouping(station_id, content_type) AS g
      FROM airings GROUP BY CUBE (station_id, content_type))
SELECT station_id, content_type, airings,
  CASE g WHEN 0 THEN airings / max(CASE WHEN g = 1 THEN airings END)
                               OVER (PARTITION BY station_id, g IN (0, 1))
         WHEN 3 THEN 1.0
         ELSE airings / max(CASE WHEN g = 3 THEN airings END) OVER () END AS share
FROM c"""

PODCAST_RATES_SQL = "WITH " + AIRINGS_CTE + """
SELECT station_id, count(*) AS shows, count(*) FILTER (WHERE has_podcast) AS with_podcast,
       count(*) FILTER (WHERE has_podcast) / count(*) AS podcast_rate,
       avg(podcast_duration) FILTER (WHERE has_podcast) AS avg_episode_s
FROM airings WHERE content_type = 'show' GROUP BY 1"""

HOURLY_ARTISTS_SQL = "WITH " + AIRINGS_CTE + """,
m AS (SELECT * FROM airings WHERE content_type = 'music' AND start_time IS NOT NULL)
SELECT station_id, date_trunc('hour', start_time) AS hour_start, count(*) AS plays,
       (SELECT count(DISTINCT a) FROM (SELECT unnest(flatten(list(artists))) AS a)) AS distinct_artists
FROM m GROUP BY 1, 2"""

TOP_TRACKS_SQL = "WITH " + AIRINGS_CTE + """,
t AS (SELECT station_id, track_id, count(*) AS plays FROM airings
      WHERE content_type = 'music' AND track_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY plays DESC, track_id)
                     AS INTEGER) AS rank FROM t)
SELECT station_id, track_id, plays, rank FROM r WHERE rank <= 5"""

THEME_PAIRS_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT row_number() OVER () AS aid, list_distinct(themes) AS ts FROM airings),
e AS (SELECT aid, unnest(ts) AS t FROM d)
SELECT a.t AS theme_a, b.t AS theme_b, count(*) AS airings
FROM e a JOIN e b ON a.aid = b.aid AND a.t < b.t GROUP BY 1, 2"""

THEME_PREFIXES_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT row_number() OVER () AS aid, list_distinct(themes) AS ts FROM airings),
e AS (SELECT aid, unnest(ts) AS t FROM d),
p AS (SELECT DISTINCT aid, array_to_string(string_split(t, '/')[1:i], '/') AS prefix, i AS depth
      FROM e, LATERAL (SELECT unnest(range(1, len(string_split(t, '/')) + 1)) AS i))
SELECT prefix, CAST(depth AS INTEGER) AS depth, count(*) AS airings FROM p GROUP BY 1, 2"""

THEME_DAILY_CHANGE_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT row_number() OVER () AS aid, CAST(timezone('UTC', start_time) AS DATE) AS day,
             list_distinct(themes) AS ts FROM airings WHERE start_time IS NOT NULL),
n AS (SELECT t AS theme, day, count(*) AS airings
      FROM (SELECT aid, day, unnest(ts) AS t FROM d) GROUP BY 1, 2)
SELECT a.theme, a.day, a.airings, COALESCE(b.airings, 0) AS prev_airings,
       a.airings - COALESCE(b.airings, 0) AS change
FROM n a LEFT JOIN n b ON a.theme = b.theme AND b.day = a.day - INTERVAL 1 DAY"""

PLAN_VS_AIRED_SQL = "WITH " + AIRINGS_CTE + """
SELECT s.station_id, s.step_id, to_timestamp(s.start) AS planned_start,
       to_timestamp(s."end") AS planned_end, a.start_time, a.end_time,
       epoch(a.start_time)::BIGINT - s.start AS start_delay_s,
       epoch(a.end_time)::BIGINT - s."end" AS overrun_s
FROM schedule s JOIN airings a ON s.station_id = a.station_id AND s.step_id = a.step_id
WHERE s.step_id IS NOT NULL AND s.step_id <> ''"""

TRANSITION_COUNTS_SQL = "WITH " + AIRINGS_CTE + """,
o AS (SELECT station_id, content_type AS from_type,
             lead(content_type) OVER (PARTITION BY station_id
                                      ORDER BY start_time, step_id NULLS LAST) AS to_type,
             lead(start_time) OVER (PARTITION BY station_id
                                    ORDER BY start_time, step_id NULLS LAST) AS nxt
      FROM airings WHERE start_time IS NOT NULL),
c AS (SELECT station_id, from_type, to_type, count(*) AS transitions FROM o
      WHERE nxt IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY station_id, from_type) AS probability
FROM c"""

# The default instant: halfway between the least and greatest snapshot, whole seconds.
_AS_OF_CTE = """,
as_of_t AS (
  SELECT to_timestamp(floor(((epoch_us(min(snapshot_ts)) + epoch_us(max(snapshot_ts))) // 2)
                            / 1000000)) AS t
  FROM docs
),
live AS (
  SELECT a.* FROM airings a, as_of_t
  WHERE a.start_time <= as_of_t.t AND as_of_t.t <= a.end_time
),
now_playing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                              ORDER BY start_time DESC, step_id NULLS LAST) AS rn
                 FROM live) WHERE rn = 1
)"""

ON_AIR_SQL = "WITH " + AIRINGS_CTE + _AS_OF_CTE + """
SELECT station_id, step_id, start_time, end_time, content_type, title FROM live"""

NOW_PLAYING_SQL = "WITH " + AIRINGS_CTE + _AS_OF_CTE + """
SELECT station_id, step_id, start_time, end_time, content_type, title, themes FROM now_playing"""

MUSIC_NOW_SQL = "WITH " + AIRINGS_CTE + _AS_OF_CTE + """
SELECT station_id, title AS track_title, artists, album, start_time FROM now_playing
WHERE starts_with(station_id, 'ONDA') AND content_type = 'music'"""

LOCAL_MAP_SQL = "WITH " + AIRINGS_CTE + _AS_OF_CTE + """
SELECT s.station_id, s.lat, s.lon, n.step_id, n.content_type, n.title, n.start_time
FROM (SELECT DISTINCT station_id, lat, lon FROM stations WHERE station_group = 'local') s
LEFT JOIN now_playing n USING (station_id)"""

LOCAL_MIX_SQL = "WITH " + AIRINGS_CTE + """,
loc AS (SELECT DISTINCT station_id, lat, lon FROM stations WHERE station_group = 'local'),
m AS (SELECT a.*, loc.lat, loc.lon FROM airings a JOIN loc USING (station_id)),
c AS (SELECT station_id, lat, lon, count(*) AS airings,
             count(*) FILTER (WHERE content_type = 'show') AS shows,
             count(*) FILTER (WHERE content_type = 'music') AS music,
             count(*) FILTER (WHERE content_type = 'blank') AS blanks
      FROM m GROUP BY 1, 2, 3),
t AS (SELECT station_id, count(DISTINCT th) AS distinct_themes
      FROM (SELECT station_id, unnest(themes) AS th FROM m) GROUP BY 1)
SELECT c.*, COALESCE(t.distinct_themes, 0) AS distinct_themes FROM c LEFT JOIN t USING (station_id)"""

DAILY_REPORT_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT *, CAST(timezone('UTC', start_time) AS DATE) AS day FROM airings
      WHERE start_time IS NOT NULL),
c AS (SELECT station_id, day, count(*) AS airings,
        count(*) FILTER (WHERE content_type = 'show') AS shows,
        count(*) FILTER (WHERE content_type = 'music') AS music,
        count(*) FILTER (WHERE content_type = 'blank') AS blanks,
        COALESCE(sum(duration_s), 0) AS airtime_s, avg(duration_s) AS avg_duration_s,
        count(*) FILTER (WHERE content_type = 'show' AND has_podcast) AS with_podcast
      FROM d GROUP BY 1, 2),
t AS (SELECT station_id, day, count(DISTINCT th) AS distinct_themes
      FROM (SELECT station_id, day, unnest(themes) AS th FROM d) GROUP BY 1, 2)
SELECT c.*, CASE WHEN shows = 0 THEN NULL ELSE with_podcast / shows END AS podcast_rate,
       COALESCE(t.distinct_themes, 0) AS distinct_themes
FROM c LEFT JOIN t USING (station_id, day)"""

TOP_SHOWS_SQL = "WITH " + AIRINGS_CTE + """,
s AS (SELECT station_id, show_title, sum(duration_s) AS airtime_s, count(*) AS airings
      FROM airings WHERE content_type = 'show' AND show_title IS NOT NULL
        AND duration_s IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY station_id
                                                 ORDER BY airtime_s DESC, show_title) AS INTEGER) AS rank
               FROM s) WHERE rank <= 3"""

FACET_FILTER_SQL = "WITH " + AIRINGS_CTE + """
SELECT station_id, step_id, start_time, content_type, themes FROM airings
WHERE content_type = 'show'
  AND len(list_filter(themes, lambda t: t = 'musique' OR starts_with(t, 'musique/'))) > 0"""

HOURLY_HISTOGRAM_SQL = "WITH " + AIRINGS_CTE + """,
s AS (SELECT CAST(floor(epoch(start_time) / 3600) AS BIGINT) * 3600 AS b, content_type
      FROM airings WHERE start_time IS NOT NULL),
g AS (SELECT unnest(range(min(b), max(b) + 1, 3600)) AS b FROM s),
t AS (SELECT unnest(['show', 'music', 'blank']) AS content_type),
c AS (SELECT b, content_type, count(*) AS n FROM s GROUP BY 1, 2)
SELECT to_timestamp(g.b) AS bucket_start, t.content_type, COALESCE(c.n, 0) AS airings
FROM g CROSS JOIN t LEFT JOIN c ON c.b = g.b AND c.content_type = t.content_type"""

THEME_CLOUD_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT row_number() OVER () AS aid, list_distinct(themes) AS ts FROM airings),
n AS (SELECT t AS value, count(*) AS airings FROM (SELECT aid, unnest(ts) AS t FROM d) GROUP BY 1),
tot AS (SELECT count(*) AS c FROM d WHERE len(ts) > 0)
SELECT value, airings, airings / (SELECT c FROM tot) AS share,
       CAST(row_number() OVER (ORDER BY airings DESC, value) AS INTEGER) AS rank
FROM n ORDER BY airings DESC, value LIMIT 20"""

DAILY_TOP_THEMES_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT row_number() OVER () AS aid,
             to_timestamp(CAST(floor(epoch(start_time) / 86400) AS BIGINT) * 86400) AS period_start,
             list_distinct(themes) AS ts FROM airings WHERE start_time IS NOT NULL),
n AS (SELECT period_start, t AS theme, count(*) AS airings
      FROM (SELECT aid, period_start, unnest(ts) AS t FROM d) GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY period_start
                                                 ORDER BY airings DESC, theme) AS INTEGER) AS rank
               FROM n) WHERE rank <= 5"""

SHARED_THEMES_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT DISTINCT date_trunc('hour', start_time) AS hour_start, station_id, t AS theme
      FROM (SELECT start_time, station_id, unnest(themes) AS t FROM airings
            WHERE start_time IS NOT NULL))
SELECT hour_start, theme, list_sort(list(station_id)) AS stations, count(*) AS n_stations
FROM d GROUP BY 1, 2 HAVING count(*) >= 2"""

THEME_LIFT_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT row_number() OVER () AS aid, list_distinct(themes) AS ts FROM airings),
e AS (SELECT aid, unnest(ts) AS t FROM d),
pairs AS (SELECT a.t AS theme_a, b.t AS theme_b, count(*) AS airings
          FROM e a JOIN e b ON a.aid = b.aid AND a.t < b.t GROUP BY 1, 2),
n AS (SELECT t, count(*) AS c FROM e GROUP BY 1),
tot AS (SELECT count(*) AS c FROM d WHERE len(ts) > 0),
deg AS (SELECT x, count(*) AS degree FROM (SELECT theme_a AS x FROM pairs
                                           UNION ALL SELECT theme_b FROM pairs) GROUP BY 1)
SELECT p.theme_a, p.theme_b, p.airings,
       p.airings * (SELECT c FROM tot) / (na.c * nb.c) AS lift,
       da.degree AS degree_a, db.degree AS degree_b
FROM pairs p JOIN n na ON na.t = p.theme_a JOIN n nb ON nb.t = p.theme_b
JOIN deg da ON da.x = p.theme_a JOIN deg db ON db.x = p.theme_b"""

SPECIAL_EVENTS_SQL = "WITH " + AIRINGS_CTE + """,
d AS (SELECT row_number() OVER () AS aid, CAST(floor(epoch(start_time) / 3600) AS BIGINT) AS h,
             list_distinct(themes) AS ts FROM airings WHERE start_time IS NOT NULL),
n AS (SELECT t AS theme, h, count(*) AS airings
      FROM (SELECT aid, h, unnest(ts) AS t FROM d) GROUP BY 1, 2),
h0 AS (SELECT min(h) AS h0 FROM d),
b AS (SELECT x.theme, x.h, x.airings,
             COALESCE((SELECT sum(y.airings) FROM n y WHERE y.theme = x.theme
                       AND y.h BETWEEN x.h - 24 AND x.h - 1), 0) / 24.0 AS baseline
      FROM n x)
SELECT theme, to_timestamp(h * 3600) AS hour_start, airings, baseline FROM b
WHERE h >= (SELECT h0 FROM h0) + 24 AND airings >= 3 AND airings >= 3 * baseline"""

FORECAST_ACCURACY_SQL = "WITH " + AIRINGS_CTE + """,
o AS (SELECT station_id, content_type AS from_type, epoch(start_time)::BIGINT AS fs,
             lead(content_type) OVER w AS to_type, epoch(lead(start_time) OVER w)::BIGINT AS ts
      FROM airings WHERE start_time IS NOT NULL
      WINDOW w AS (PARTITION BY station_id ORDER BY start_time, step_id NULLS LAST)),
tr AS (SELECT * FROM o WHERE ts IS NOT NULL),
b AS (SELECT min(epoch(start_time))::BIGINT AS lo, max(epoch(start_time))::BIGINT AS hi
      FROM airings WHERE start_time IS NOT NULL),
cut AS (SELECT lo + (800000 * (hi - lo)) // 1000000 AS c FROM b),
train AS (SELECT * FROM tr WHERE ts < (SELECT c FROM cut)),
test AS (SELECT * FROM tr WHERE fs >= (SELECT c FROM cut)),
m1 AS (SELECT station_id, from_type, to_type AS p1 FROM (
         SELECT station_id, from_type, to_type, row_number() OVER (
           PARTITION BY station_id, from_type ORDER BY count(*) DESC, to_type) AS r
         FROM train GROUP BY 1, 2, 3) WHERE r = 1),
m2 AS (SELECT station_id, to_type AS p2 FROM (
         SELECT station_id, to_type, row_number() OVER (
           PARTITION BY station_id ORDER BY count(*) DESC, to_type) AS r
         FROM train GROUP BY 1, 2) WHERE r = 1)
SELECT t.station_id, count(*) AS test_transitions,
       count(*) FILTER (WHERE COALESCE(p1, p2, 'music') = t.to_type) AS correct,
       count(*) FILTER (WHERE COALESCE(p1, p2, 'music') = t.to_type) / count(*) AS accuracy
FROM test t LEFT JOIN m1 USING (station_id, from_type) LEFT JOIN m2 USING (station_id)
GROUP BY 1"""
