"""Theme analytics over airings: distribution, hierarchy, trends, co-occurrence and events.

Theme paths are slash-separated (``monde/afrique/senegal``) and compared as exact text.
An airing counts once per distinct value, even when its list repeats a path. Pairs are
built inside each airing's own (short) theme list, so co-occurrence needs no self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.functions import columns as C
from ondine.operators import nearest as N
from ondine.operators.airing_stats import _top_k
from ondine.operators.search import airing_text


def theme_values(airings: DataFrame, level: str = "theme") -> DataFrame:
    """Add ``_vals``: distinct theme paths (``theme``) or categories (``category``)."""
    themes = C.distinct_themes("themes")
    if level == "category":
        vals = F.array_distinct(F.transform(themes, lambda t: F.substring_index(t, "/", 1)))
    elif level == "theme":
        vals = themes
    else:
        raise ValueError("level must be 'theme' or 'category'")
    return airings.withColumn("_vals", F.filter(vals, lambda v: v.isNotNull()))


def theme_airing_counts(airings: DataFrame, level: str = "theme") -> DataFrame:
    """``value, airings`` plus one row with a null value counting airings with any theme."""
    v = theme_values(airings, level)
    marker = F.when(F.size("themes") > 0, F.array(F.lit(None).cast("string"))).otherwise(
        F.array().cast("array<string>"))
    return (v.select(F.explode(F.concat("_vals", marker)).alias("value"))
            .groupBy("value").agg(F.count("*").alias("airings")))


def _beside_total(counts: DataFrame) -> DataFrame:
    """Counts of :func:`theme_airing_counts` by value, each beside ``_N``, that of airings with any theme."""
    total = counts.filter(F.col("value").isNull()).agg(F.max("airings").alias("_N"))
    return counts.filter(F.col("value").isNotNull()).crossJoin(F.broadcast(total))  # one row


def theme_distribution(airings: DataFrame, level: str = "theme", k: int = 20) -> DataFrame:
    """The ``k`` most aired values with their share of airings that have any theme."""
    shared = _beside_total(theme_airing_counts(airings, level)).withColumn("share", F.col("airings") / F.col("_N"))
    return _top_k(shared, [], [F.col("airings").desc(), F.col("value")], k).select(
        "value", "airings", "share", "rank")


def theme_hierarchy(airings: DataFrame) -> DataFrame:
    """Airings per path prefix and depth; an airing counts once per prefix."""
    def prefixes(t):
        parts = F.split(t, "/", -1)
        return F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.struct(F.array_join(F.slice(parts, 1, i), "/").alias("prefix"),
                                              i.alias("depth")))
    themes = F.filter(C.distinct_themes("themes"), lambda t: t.isNotNull())
    per_airing = F.array_distinct(F.flatten(F.transform(themes, prefixes)))
    return (airings.select(F.explode(per_airing).alias("_p"))
            .groupBy(F.col("_p.prefix").alias("prefix"), F.col("_p.depth").alias("depth"))
            .agg(F.count("*").alias("airings")))


def _exploded_themes(airings: DataFrame, *keys) -> DataFrame:
    return airings.select(*keys, F.explode(F.filter(C.distinct_themes("themes"),
                                                    lambda t: t.isNotNull())).alias("theme"))


def theme_trends(airings: DataFrame, period_s: int = 86400, k: int = 5) -> DataFrame:
    """The ``k`` most aired themes in each epoch-aligned period of start time."""
    a = airings.filter(F.col("start_time").isNotNull()).withColumn(
        "period_start",
        F.timestamp_seconds(F.floor(F.unix_seconds("start_time") / period_s) * period_s))
    counts = _exploded_themes(a, "period_start").groupBy("period_start", "theme").agg(
        F.count("*").alias("airings"))
    return _top_k(counts, ["period_start"], [F.col("airings").desc(), F.col("theme")], k)


def theme_cooccurrence(airings: DataFrame) -> DataFrame:
    """Unordered pairs of different themes aired together, with ``theme_a < theme_b``."""
    return (airings.select(F.explode(C.theme_pairs("themes")).alias("_p"))
            .groupBy(F.col("_p.theme_a").alias("theme_a"), F.col("_p.theme_b").alias("theme_b"))
            .agg(F.count("*").alias("airings")))


def theme_graph(airings: DataFrame) -> DataFrame:
    """Co-occurrence pairs with lift and node degrees.

    ``lift = airings(a,b) * N / (n(a) * n(b))`` where ``N`` counts airings with any
    theme and ``n(x)`` airings with ``x``. Node tables hold one row per theme.
    """
    pairs = theme_cooccurrence(airings)
    nodes = _beside_total(theme_airing_counts(airings))
    degree = (pairs.select(F.explode(F.array(F.col("theme_a"), F.col("theme_b"))).alias("value"))
              .groupBy("value").agg(F.count("*").alias("degree")))
    nodes = nodes.join(degree, "value", "left")
    na = nodes.select(F.col("value").alias("theme_a"), F.col("airings").alias("_na"),
                      F.col("degree").alias("degree_a"), "_N")
    nb = nodes.select(F.col("value").alias("theme_b"), F.col("airings").alias("_nb"),
                      F.col("degree").alias("degree_b"))
    g = pairs.join(na, "theme_a").join(nb, "theme_b")
    return g.select("theme_a", "theme_b", "airings",
                    (F.col("airings") * F.col("_N") / (F.col("_na") * F.col("_nb"))).alias("lift"),
                    "degree_a", "degree_b")


def theme_evolution(airings: DataFrame) -> DataFrame:
    """Daily airings per theme and the change from the previous calendar day."""
    a = airings.filter(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    daily = _exploded_themes(a, "day").groupBy("theme", "day").agg(F.count("*").alias("airings"))
    prev = daily.select("theme", F.date_add("day", 1).alias("day"),
                        F.col("airings").alias("prev_airings"))
    return (daily.join(prev, ["theme", "day"], "left")
            .withColumn("prev_airings", F.coalesce("prev_airings", F.lit(0)).cast("bigint"))
            .withColumn("change", F.col("airings") - F.col("prev_airings")))


def shared_themes(airings: DataFrame) -> DataFrame:
    """Themes carried by at least two stations within the same UTC hour of start."""
    a = airings.filter(F.col("start_time").isNotNull()).withColumn(
        "hour_start", F.date_trunc("hour", "start_time"))
    pairs = _exploded_themes(a, "hour_start", "station_id").distinct()
    return (pairs.groupBy("hour_start", "theme")
            .agg(F.array_sort(F.collect_list("station_id")).alias("stations"))
            .withColumn("n_stations", F.size("stations").cast("bigint"))
            .filter(F.col("n_stations") >= 2))


def special_events(airings: DataFrame, span_hours: int = 24, min_airings: int = 3,
                   factor: float = 3.0) -> DataFrame:
    """Theme hours aired at least ``factor`` times the theme's hourly mean over the
    previous ``span_hours`` (missing hours count as 0), with at least ``min_airings``.

    The trailing sum is a range window over the per-(theme, hour) counts: one row per
    theme and active hour, whatever the number of airings behind it.
    """
    a = airings.filter(F.col("start_time").isNotNull()).withColumn(
        "_h", F.floor(F.unix_seconds("start_time") / 3600))
    h0 = a.agg(F.min("_h")).first()[0]
    if h0 is None:
        return a.sparkSession.createDataFrame(
            [], "theme string, hour_start timestamp, airings bigint, baseline double")
    n = _exploded_themes(a, "_h").groupBy("theme", "_h").agg(F.count("*").alias("airings"))
    w = Window.partitionBy("theme").orderBy("_h").rangeBetween(-span_hours, -1)
    n = n.withColumn("baseline", F.coalesce(F.sum("airings").over(w), F.lit(0)) / span_hours)
    return (n.filter((F.col("_h") >= h0 + span_hours) & (F.col("airings") >= min_airings)
                     & (F.col("airings") >= factor * F.col("baseline")))
            .select("theme", F.timestamp_seconds(F.col("_h") * 3600).alias("hour_start"),
                    "airings", "baseline"))


def _members(rows: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each ``profile``: no more of them can be among the ``k`` nearest."""
    first = Window.partitionBy("profile").orderBy(*order)
    return (rows.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k).drop("_n")
            .withColumnRenamed("profile", "item_id"))


def similar_shows(airings: DataFrame, k: int = 5) -> DataFrame:
    """For each show, the ``k`` shows closest to it in themes.

    A show's profile counts its airings per theme; similarity is the cosine of two profiles,
    rounded to 9 decimals. Ties go to the lesser id. Shows with one profile are compared once,
    and profiles are only paired where they can still be among the ``k`` nearest.
    """
    shows = airings.where("content_type = 'show' and show_id is not null")
    counted = (shows.select("show_id", F.explode(C.distinct_themes("themes")).alias("theme")).where("theme is not null")
               .groupBy("show_id", "theme").agg(F.count("*").alias("n"))
               .groupBy("show_id").agg(F.array_sort(F.collect_list(F.struct("theme", "n"))).alias("counts"))
               .withColumn("profile", F.sha2(F.to_json("counts"), 256)).checkpoint())
    vectors = N.unit_vectors(
        counted.dropDuplicates(["profile"]).select(F.col("profile").alias("id"), F.inline("counts"))
        .select("id", F.col("theme").alias("feature"), F.col("n").cast("double").alias("weight"))).checkpoint()
    suggested = _members(counted.select("profile", F.col("show_id").alias("suggested_id")), ["suggested_id"], k + 1)
    # A show's own profile takes one of the places.
    scored = (counted.select("show_id", F.col("profile").alias("query_id"))
              .join(N.nearest(vectors, vectors, k + 1), "query_id").join(suggested, "item_id")
              .where("show_id <> suggested_id"))
    best = Window.partitionBy("show_id").orderBy(F.col("similarity").desc(), "suggested_id")
    titles = shows.groupBy(F.col("show_id").alias("suggested_id")).agg(F.max("show_title").alias("suggested_title"))
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(titles, "suggested_id", "left")
            .select("show_id", "suggested_id", "suggested_title", "similarity", "rank"))


def suggest_themes(airings: DataFrame, k: int = 3, neighbours: int = 10) -> DataFrame:
    """The ``k`` likeliest themes of each show airing that carries none.

    They come from the ``neighbours`` airings with themes whose texts are most similar: a theme
    scores the share of their similarity that belongs to airings with it. Texts are compared by
    the cosine of their tokens' counts, each weighted by how rare the token is among airings with
    themes. Ties go to the least station, step id and start, nulls last. Airings without similar
    ones get no suggestion. Airings with equal texts are compared once.
    """
    key = ["station_id", "step_id", "start_time"]
    themes = F.filter(C.distinct_themes("themes"), lambda t: t.isNotNull())
    shows = (airing_text(airings.where("content_type = 'show'"))
             .select(*key, themes.alias("themes"), F.array_sort("tokens").alias("tokens"))
             .withColumns({"profile": F.sha2(F.array_join("tokens", " "), 256), "tagged": F.size("themes") > 0})
             .checkpoint())
    texts = shows.groupBy("profile").agg(F.first("tokens").alias("tokens"), F.count_if("tagged").alias("tagged"),
                                         F.count_if(~F.col("tagged")).alias("untagged"))
    words = (texts.select("profile", "tagged", F.explode("tokens").alias("feature"))
             .groupBy("profile", "feature").agg(F.count("*").alias("n"), F.first("tagged").alias("tagged")))
    holders = words.groupBy("feature").agg(F.sum("tagged").alias("holders"))
    total = shows.where("tagged").count()
    weights = words.join(holders, "feature").select(
        F.col("profile").alias("id"), "feature",
        (F.col("n") * F.log((F.lit(total) + 1) / (F.col("holders") + 1))).alias("weight"))
    vectors = (N.unit_vectors(weights).join(texts.select(F.col("profile").alias("id"), "tagged", "untagged"), "id")
               .checkpoint())
    order = ["station_id", F.col("step_id").asc_nulls_last(), F.col("start_time").asc_nulls_last()]
    near = (N.nearest(vectors.where("untagged > 0"), vectors.where("tagged > 0"), neighbours)
            .join(_members(shows.where("tagged").drop("tokens", "tagged"), order, neighbours), "item_id"))
    closest = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), *order)
    near = (near.withColumn("_n", F.row_number().over(closest)).where(F.col("_n") <= neighbours)
            .withColumn("_all", F.sum("similarity").over(Window.partitionBy("query_id"))))
    scores = (near.select("query_id", "similarity", "_all", F.explode("themes").alias("theme"))
              .groupBy("query_id", "theme")
              .agg(F.round(F.sum("similarity") / F.first("_all"), 9).alias("score")))
    best = _top_k(scores, ["query_id"], [F.col("score").desc(), F.col("theme")], k)
    return (shows.where("not tagged").select(*key, F.col("profile").alias("query_id"))
            .join(best, "query_id").select(*key, "theme", "score", "rank"))
