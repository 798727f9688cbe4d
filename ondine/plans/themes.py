"""Theme reports over airings: tag cloud, hierarchy, trends, pairs, graph and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine.functions import columns as C
from ondine.operators import graph as G
from ondine.operators import themes as TH
from ondine.plans.airings import airings, saved_airings
from ondine.session import checkpoint_root


def theme_distribution(spark: SparkSession, root: str, level: str = "theme",
                       k: int = 20) -> DataFrame:
    return TH.theme_distribution(airings(spark, root), level, k)


def theme_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return TH.theme_hierarchy(airings(spark, root))


def theme_trends(spark: SparkSession, root: str, period_s: int = 86400, k: int = 5) -> DataFrame:
    return TH.theme_trends(airings(spark, root), period_s, k)


def theme_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return TH.theme_cooccurrence(airings(spark, root))


def theme_graph(spark: SparkSession, root: str) -> DataFrame:
    return TH.theme_graph(saved_airings(spark, root, "themes"))


def theme_evolution(spark: SparkSession, root: str) -> DataFrame:
    return TH.theme_evolution(airings(spark, root))


def shared_themes(spark: SparkSession, root: str) -> DataFrame:
    return TH.shared_themes(airings(spark, root))


def special_events(spark: SparkSession, root: str, span_hours: int = 24) -> DataFrame:
    return TH.special_events(saved_airings(spark, root, "themes", "start_time"), span_hours)


def recommend_shows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The shows of the whole network that are closest to each show in themes."""
    return TH.similar_shows(saved_airings(spark, root, "content_type", "show_id", "show_title", "themes"), k)


def suggest_themes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Themes for aired shows that carry none, from the shows with the most similar texts."""
    checkpoint_root(spark)
    return TH.suggest_themes(airings(spark, root), k)


def _theme_nodes(a: DataFrame) -> DataFrame:
    return (a.select(F.explode(F.filter(C.distinct_themes("themes"), lambda t: t.isNotNull()))
                     .alias("node")).distinct())


def theme_communities(spark: SparkSession, root: str, min_pairs: int = 2) -> DataFrame:
    """Connected components of the theme graph over pairs aired together ``min_pairs``+
    times; each component is named by its least theme."""
    a = saved_airings(spark, root, "themes")
    nodes = _theme_nodes(a)
    edges = (TH.theme_cooccurrence(a).filter(F.col("airings") >= min_pairs)
             .select(F.col("theme_a").alias("src"), F.col("theme_b").alias("dst")))
    labels = G.connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("theme"), F.col("label").alias("community"), "size")


def theme_rank(spark: SparkSession, root: str, damping: float = 0.85, accuracy: float = 1e-10) -> DataFrame:
    """PageRank of themes in the co-occurrence graph weighted by shared airings.

    Each score differs from the exact one by at most ``accuracy`` times itself, so results of
    different runs can be compared.
    """
    a = saved_airings(spark, root, "themes")
    nodes = _theme_nodes(a)
    edges = TH.theme_cooccurrence(a).select(
        F.col("theme_a").alias("src"), F.col("theme_b").alias("dst"),
        F.col("airings").cast("double").alias("weight"))
    ranks = G.pagerank(nodes, edges, damping, accuracy)
    return ranks.select(F.col("node").alias("theme"), F.col("rank").alias("rank_score"))


def comparable_theme_rank(spark: SparkSession, root: str) -> DataFrame:
    """:func:`theme_rank` to within a ten-millionth of each score, in fewer iterations."""
    return theme_rank(spark, root, accuracy=1e-7)
