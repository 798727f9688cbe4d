"""Collector: triage raw grid responses and normalise each grid step into an observation.

One response is one poll of one station. A poll that fails (HTTP status other than
200, an ``errors`` key, a missing or malformed grid) yields no step; a usable poll
yields one observation per grid step, in grid order, all sharing the poll instant as
``snapshot_time``. Everything here is a narrow, per-row transformation (no shuffle)
apart from removing duplicate landings of the same response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine import schemas
from ondine.functions import columns as C

STATUSES = ("http_error", "api_error", "no_data", "empty", "ok")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per (station_id, polled_at): a response landed twice counts once."""
    return responses.dropDuplicates(["station_id", "polled_at"])


def with_triage(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``counted_request``, ``n_steps`` and ``grid`` (raw step texts).

    Rules, first that applies: ``http_error`` when the status is null or not 200;
    ``api_error`` when the body is a JSON object with an ``errors`` key, whatever its
    value; ``no_data`` when the body is not an object, ``data`` is null or not an
    object, or ``grid`` is null or not an array; ``empty`` when ``grid`` is absent or
    ``[]``; otherwise ``ok``.

    The body is parsed once into a ``map<string,string>`` (keys give presence, values
    keep the raw JSON of each member), then ``data`` once and ``grid`` once: three
    parses of shrinking text instead of one per question asked.
    """
    df = responses.withColumn("_body", F.when(
        C.is_one_json_value("body"), F.from_json("body", "map<string,string>")))
    df = df.withColumn("_data", F.from_json(F.col("_body")["data"], "map<string,string>"))
    df = df.withColumn("grid", F.from_json(F.col("_data")["grid"], "array<string>"))
    body_keys, data_keys = F.map_keys("_body"), F.map_keys("_data")
    http_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    status = (
        F.when(~http_ok, "http_error")
        .when(C.has_key(body_keys, "errors"), "api_error")
        .when(F.col("_body").isNull(), "no_data")
        .when(~C.has_key(body_keys, "data"), "empty")
        .when(F.col("_data").isNull(), "no_data")        # data null or not an object
        .when(~C.has_key(data_keys, "grid"), "empty")
        .when(F.col("grid").isNull(), "no_data")         # grid null or not an array
        .when(F.size("grid") == 0, "empty")
        .otherwise("ok")
    )
    return (df.withColumns({"status": status, "counted_request": http_ok})
            .withColumn("n_steps", F.when(F.col("status") == "ok", F.size("grid")).otherwise(0))
            .drop("_body", "_data"))


def triage_responses(responses: DataFrame) -> DataFrame:
    """Classify each distinct response as http_error, api_error, no_data, empty or ok."""
    return (with_triage(distinct_responses(responses))
            .select("station_id", "polled_at", "cycle_id", "http_status", "status",
                    "counted_request", F.col("n_steps").cast("int").alias("n_steps")))


def failed_responses(triaged: DataFrame) -> DataFrame:
    """Responses of :func:`with_triage` without usable steps, with their status and day."""
    return triaged.filter(F.col("status") != "ok").select(
        "station_id", "polled_at", "cycle_id", "http_status", "status", "counted_request",
        F.to_date("polled_at").alias("snapshot_date"))


def local_roster(stations: DataFrame) -> DataFrame:
    """Roster rows of the local group with their coordinates.

    The roster is a dimension table (one row per station of the network, a few dozen
    rows, and it does not grow with the feed); it is broadcast to the scan once its row
    count is checked.
    """
    return C.broadcast_if_small(
        stations.filter(F.col("station_group") == "local")
        .select("station_id", F.lit(True).alias("_local"), "lat", "lon")
        .dropDuplicates(["station_id"]))


def kept_step_count():
    """Number of grid steps a usable response turns into observations (shows whose
    diffusion is null or empty are not kept); 0 for any other status."""
    kept = F.filter("grid", lambda s: ~(C.has_key(F.json_object_keys(s), "diffusion")
                                       & ~C.is_nonempty_object(F.get_json_object(s, "$.diffusion"))))
    return F.when(F.col("status") == "ok", F.size(kept)).otherwise(0)


def explode_steps(triaged: DataFrame) -> DataFrame:
    """One row per grid step of each usable response, keeping its raw JSON and position."""
    return (triaged.filter(F.col("status") == "ok")
            .select("cycle_id", "station_id", "polled_at",
                    F.posexplode("grid").alias("step_pos", "step_raw")))


def normalize_steps(steps: DataFrame, stations: DataFrame) -> DataFrame:
    """Turn raw grid steps into typed observations with roster attributes.

    Keeps the full nested payload (``current_show``, ``podcast_episode``,
    ``current_track``, ``artists_raw``) so that messages can be encoded from it.
    """
    s = F.col("_s")
    diff = s["diffusion"]
    track = s["track"]
    # One map parse gives the step's keys (absent and null told apart) and the raw
    # diffusion text; the typed parse gives the fields.
    df = steps.withColumns({"_m": F.from_json("step_raw", "map<string,string>"),
                            "_s": F.from_json("step_raw", schemas.STEP)})
    df = df.withColumns({"_keys": F.map_keys("_m"),
                         "_diff": F.from_json(F.col("_m")["diffusion"], "map<string,string>")})
    content_type = (F.when(C.has_key("_keys", "diffusion"), "show")
                    .when(C.has_key("_keys", "track"), "music").otherwise("blank"))
    df = df.withColumn("content_type", content_type)
    # A show whose diffusion is null or {} carries nothing to publish.
    df = df.filter((F.col("content_type") != "show")
                   | (F.coalesce(F.size("_diff"), F.lit(0)) > 0))
    is_show = F.col("content_type") == "show"
    is_music = F.col("content_type") == "music"
    is_blank = F.col("content_type") == "blank"
    podcast_keys = F.from_json(F.col("_diff")["podcastEpisode"], "map<string,string>")
    has_podcast = is_show & (F.coalesce(F.size(podcast_keys), F.lit(0)) > 0)
    edges = diff["taxonomiesConnection"]["edges"]
    themes = F.when(is_show, F.coalesce(F.transform(
        F.filter(edges, lambda e: (e["node"]["type"] == "theme")
                 & (F.length(e["node"]["path"]) > 0)),
        lambda e: e["node"]["path"]), F.array().cast("array<string>"))
    ).otherwise(F.array().cast("array<string>"))
    artists_raw = F.when(is_music, track["mainArtists"])
    pe = diff["podcastEpisode"]
    df = df.withColumns({
        "step_id": F.when(C.has_key("_keys", "id"), s["id"]).otherwise(F.lit("")),
        "snapshot_time": F.col("polled_at"),
        "station_name": C.station_name("station_id"),
        "broadcast_start": C.epoch_to_timestamp(s["start"]),
        "broadcast_end": C.epoch_to_timestamp(s["end"]),
        "episode_title": F.when(is_show, diff["title"]),
        "description": F.when(is_show, diff["standFirst"]),
        "show_url": F.when(is_show, diff["url"]),
        "published_date": F.when(is_show, diff["published_date"]),
        "episode_id": F.when(is_show, diff["id"]),
        "has_show": is_show & diff["show"].isNotNull(),
        "show_id": F.when(is_show, diff["show"]["id"]),
        "show_title": F.when(is_show, diff["show"]["title"]),
        "podcast_episode": F.when(has_podcast, F.struct(
            pe["id"].alias("id"), pe["title"].alias("title"), pe["url"].alias("audio_url"),
            pe["playerUrl"].alias("player_url"), pe["duration"].alias("duration"),
            pe["created"].alias("created"))),
        "track_id": F.when(is_music, track["id"]),
        "track_title": F.when(is_music, track["title"]),
        "album": F.when(is_music, track["albumTitle"]),
        "artists_raw": artists_raw,
        "artists": C.artists_array(artists_raw),
        "blank_title": F.when(is_blank, F.when(C.has_key("_keys", "title"), s["title"])
                              .otherwise(F.lit("Unknown"))),
        "themes": themes,
        "has_podcast": F.coalesce(has_podcast, F.lit(False)),
    })
    df = df.withColumn("is_current", F.coalesce(
        C.between_closed("snapshot_time", "broadcast_start", "broadcast_end"), F.lit(False)))
    roster = local_roster(stations)
    df = df.join(roster, "station_id", "left")
    return df.withColumn("is_local_station", F.coalesce(F.col("_local"), F.lit(False))) \
             .drop("_keys", "_s", "_local", "_m", "_diff")


OBSERVATION_COLUMNS = [
    "cycle_id", "station_id", "snapshot_time", "step_pos", "step_id", "station_name",
    "broadcast_start", "broadcast_end", "content_type", "is_local_station", "lat", "lon",
    "episode_title", "description", "show_id", "show_title", "track_title", "album",
    "artists", "blank_title", "themes", "has_podcast", "is_current",
]


def observations_full(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct responses, triaged, exploded and normalised, with the full payload."""
    return normalize_steps(explode_steps(with_triage(distinct_responses(responses))), stations)


def collect_observations(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """One typed observation per grid step of each usable response."""
    return observations_full(responses, stations).select(
        *[F.col(c) for c in OBSERVATION_COLUMNS]).withColumn(
        "step_pos", F.col("step_pos").cast("int"))
