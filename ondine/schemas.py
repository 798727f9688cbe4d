"""Declared schemas of the feed.

Raw inputs are read with these fixed types instead of inferred ones, so a batch and a
stream over the same files see identical columns. Fields whose JSON type varies in the
wild (``mainArtists`` may be an array or a bare string, ``year`` may be ``"n/a"``) are
declared as strings and normalised afterwards.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                     T.DoubleType(), T.TimestampType())


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


STATIONS = _struct(("station_idx", L), ("station_id", S), ("station_group", S),
                   ("lat", D), ("lon", D))

RESPONSES = _struct(("cycle_id", L), ("station_id", S), ("polled_at", TS),
                    ("http_status", I), ("body", S))

MESSAGES = _struct(("key", S), ("value", S), ("partition", I), ("offset", L),
                   ("timestamp", TS))

SCHEDULE = _struct(("step_id", S), ("station_id", S), ("start", L), ("end", L), ("step", S))

GEO = _struct(("lat", D), ("lon", D))

# One grid step as returned by the programme-grid API.
TAXONOMY_NODE = _struct(("id", S), ("path", S), ("type", S), ("title", S))
STEP = _struct(
    ("id", S), ("start", L), ("end", L), ("title", S),
    ("diffusion", _struct(
        ("id", S), ("title", S), ("standFirst", S), ("url", S), ("published_date", S),
        ("show", _struct(("id", S), ("title", S))),
        ("taxonomiesConnection", _struct(
            ("edges", T.ArrayType(_struct(("node", TAXONOMY_NODE)))))),
        ("podcastEpisode", _struct(("id", S), ("title", S), ("url", S), ("playerUrl", S),
                                   ("duration", L), ("created", L))),
    )),
    ("track", _struct(("id", S), ("title", S), ("albumTitle", S), ("mainArtists", S))),
)

CURRENT_SHOW = _struct(("id", S), ("title", S), ("description", S), ("url", S),
                       ("published_date", S), ("show_id", S), ("show_title", S))
PODCAST_EPISODE = _struct(("id", S), ("title", S), ("audio_url", S), ("player_url", S),
                          ("duration", L), ("created", L))
CURRENT_TRACK = _struct(("id", S), ("title", S), ("album", S),
                        ("artists", T.ArrayType(S)))

# A topic message as decoded by the indexer. Besides the collector's own fields it
# accepts the optional track fields some producers send (group name, album title,
# year, label) and a text podcast flag nested in the show.
MESSAGE_VALUE = _struct(
    ("step_id", S), ("station_id", S), ("station_name", S), ("snapshot_time", S),
    ("broadcast_start", S), ("broadcast_end", S), ("content_type", S),
    ("is_local_station", B), ("geo_location", GEO),
    ("current_show", _struct(("id", S), ("title", S), ("description", S), ("url", S),
                             ("published_date", S), ("show_id", S), ("show_title", S),
                             ("has_podcast", S))),
    ("podcast_episode", PODCAST_EPISODE),
    ("current_track", _struct(("id", S), ("title", S), ("album", S), ("artists", S),
                              ("musical_group_name", S), ("album_title", S), ("year", S),
                              ("label", S))),
    ("blank_title", S), ("themes", T.ArrayType(S)), ("has_podcast", B), ("is_current", B),
)

# A stored index document (one per station and snapshot).
DOCUMENT = _struct(
    ("doc_id", S), ("snapshot_date", T.DateType()), ("station_id", S), ("station_name", S),
    ("step_id", S), ("snapshot_time", S), ("event_time", TS), ("broadcast_start", S),
    ("broadcast_end", S), ("broadcast_start_time", TS), ("broadcast_end_time", TS),
    ("content_type", S), ("is_local_station", B), ("location", GEO),
    ("current_show", CURRENT_SHOW), ("podcast_episode", PODCAST_EPISODE),
    ("current_track", CURRENT_TRACK), ("blank_title", S), ("themes", T.ArrayType(S)),
    ("has_podcast", B), ("is_current", B), ("show_title", S), ("episode_title", S),
    ("show_url", S), ("description", S), ("track_title", S), ("artist", S), ("album", S),
    ("release_year", I), ("music_label", S), ("is_currently_live", B), ("theme_count", I),
    ("theme_categories", T.ArrayType(S)), ("station_brand", S),
)

# The same with the version of the row; stored documents that were never replaced have none.
STORED_DOCUMENT = T.StructType([*DOCUMENT.fields, T.StructField("_version", L)])
