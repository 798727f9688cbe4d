"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station brand rules: first case-sensitive id prefix that matches, in this order.
BRAND_RULES = [
    ("LUMENDIRECT", "Lumen Direct"),
    ("LUMENSAVOIRS", "Lumen Savoirs"),
    ("LUMENFLASH", "Lumen Flash"),
    ("LUMENCLASSIQUE", "Lumen Classique"),
    ("ONDA", "Onda"),
    ("LUMENREGION", "Lumen Région"),
    ("RYTHME", "Rythme"),
]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- JSON key presence

def json_keys(text) -> Column:
    """Top-level keys of a JSON object; null when the text is not a JSON object."""
    return F.json_object_keys(col_(text))


def is_one_json_value(text) -> Column:
    """True when the text is exactly one JSON value, with nothing behind it.

    The parser stops behind the first whole value. So the text is tried inside an array and
    inside an object: what closes one of them early doesn't close the other.
    """
    listed = F.json_array_length(F.concat(F.lit("["), col_(text), F.lit("]"))) == 1
    named = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), col_(text), F.lit("}")))) == 1
    return F.coalesce(listed & named, F.lit(False))


def has_key(keys, name: str) -> Column:
    """True when ``name`` is a key (whatever its value, null included)."""
    return F.coalesce(F.array_contains(col_(keys), name), F.lit(False))


def is_nonempty_object(raw_json) -> Column:
    """True when the JSON text is an object with at least one key."""
    return F.coalesce(F.array_size(F.json_object_keys(col_(raw_json))), F.lit(0)) > 0


# ---------------------------------------------------------------------------- times

def epoch_to_timestamp(epoch) -> Column:
    """Epoch seconds to a timestamp; 0 and null give null."""
    e = col_(epoch)
    return F.when(e.isNotNull() & (e != 0), F.timestamp_seconds(e))


def iso_text(ts) -> Column:
    """UTC ISO-8601 text ending ``+00:00``; six fraction digits unless the fraction is 0."""
    t = col_(ts)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ssxxx")
    frac = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(t.isNull(), None).when(F.unix_micros(t) % 1_000_000 == 0, whole).otherwise(frac)


def parse_iso(text) -> Column:
    """ISO-8601 text to a timestamp; unparseable text gives null."""
    return F.try_to_timestamp(col_(text))


def between_closed(ts, start, end) -> Column:
    """``start <= ts <= end`` with both ends inclusive (null when a bound is null)."""
    t = col_(ts)
    return (col_(start) <= t) & (t <= col_(end))


# ------------------------------------------------------------------------- stations

def station_name(station_id) -> Column:
    """Display name of a station id: ``_`` becomes a space, each letter that follows a
    non-letter is upper-cased and every other letter lower-cased (``ONDA_80S`` gives
    ``Onda 80S``)."""
    s = F.replace(col_(station_id), F.lit("_"), F.lit(" "))
    # initcap only splits on spaces; it agrees with the rule when the id holds
    # nothing but letters and spaces, which is the common case.
    simple = F.initcap(s)
    per_char = F.array_join(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
        lambda i: F.when(
            (i == 1) | ~F.substring(s, i - 1, 1).rlike("^\\p{L}$"),
            F.upper(F.substring(s, i, 1)),
        ).otherwise(F.lower(F.substring(s, i, 1))),
    ), "")
    return F.when(s.rlike("^[\\p{L} ]*$"), simple).otherwise(per_char)


def station_brand(station_id, rules=BRAND_RULES) -> Column:
    """Brand of a station: the first rule whose prefix starts the id, else null."""
    sid = col_(station_id)
    expr = None
    for prefix, brand in rules:
        cond = sid.startswith(prefix)
        expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
    return expr


# --------------------------------------------------------------------------- themes

def theme_categories(themes) -> Column:
    """Text before the first ``/`` of each theme, de-duplicated in first-seen order."""
    return F.array_distinct(F.transform(col_(themes), lambda t: F.substring_index(t, "/", 1)))


def distinct_themes(themes) -> Column:
    """The distinct theme paths of an airing (exact text), empty for null."""
    return F.coalesce(F.array_distinct(col_(themes)), F.array().cast("array<string>"))


def theme_pairs(themes) -> Column:
    """Unordered pairs of different theme paths of one airing, as
    ``struct(theme_a, theme_b)`` with ``theme_a < theme_b`` by code point.

    The pairs are built inside the row from its own (small, bounded) theme list, so no
    self-join or shuffle is needed.
    """
    t = F.array_sort(F.filter(distinct_themes(themes), lambda x: x.isNotNull()))
    return F.flatten(F.transform(
        t, lambda a, i: F.transform(
            F.filter(t, lambda b, j: j > i),
            lambda b: F.struct(a.alias("theme_a"), b.alias("theme_b")))))


def scrub_placeholder(text) -> Column:
    """Null for a text shaped like an unresolved template (``%{...}``)."""
    t = col_(text)
    return F.when(~(t.startswith("%{") & t.endswith("}")) | t.isNull(), t)


def artists_array(raw) -> Column:
    """Artist list from a field sent either as a JSON array or as a bare string."""
    r = col_(raw)
    as_array = F.from_json(r, "array<string>")
    return F.when(r.isNull(), None).when(
        F.json_array_length(r).isNotNull(), as_array).otherwise(F.array(r))


# ------------------------------------------------------------------------ dimension

#: Largest dimension table (rows) broadcast to every task; beyond it joins shuffle.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(dim, max_rows: int = BROADCAST_MAX_ROWS):
    """Broadcast a dimension table only after checking its row count.

    The check is a count over the (small, columnar) dimension table; a table above the
    bound is returned as is, so Spark plans a shuffle join (or AQE broadcasts it if its
    measured size turns out to be small).
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


# ------------------------------------------------------------------------------ geo

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of mean Earth radius."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dp = p2 - p1
    dl = F.radians(col_(lon2)) - F.radians(col_(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
