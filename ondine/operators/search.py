"""Keyword search over aired shows: tokens, BM25 ranking and highlighted hits.

Scoring is distributed: only tokens that are query terms are exploded, document
frequencies come from one aggregate over those rows, and the collection statistics
(number of shows, mean length) from one global aggregate. The final top-k is Spark's
``TakeOrderedAndProject``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ondine.functions import text as X

K1, B = 1.2, 0.75


def airing_text(airings: DataFrame) -> DataFrame:
    """Add ``tokens``: analysed title, show title and description (nulls skipped)."""
    joined = F.concat_ws(" ", "title", "show_title", "description")
    return airings.withColumn("tokens", X.tokens(joined))


def analyze_text(airings: DataFrame) -> DataFrame:
    return airing_text(airings).select("station_id", "step_id", "start_time", "tokens")


def search_shows(airings: DataFrame, terms=("Climat", "forêt"), k: int = 10) -> DataFrame:
    """The ``k`` show airings with the best BM25 score for any of ``terms``."""
    return _ranked(airings, terms, k).drop("description")


def _ranked(airings: DataFrame, terms, k: int) -> DataFrame:
    query = X.analyze_terms(terms)
    shows = airing_text(airings.filter(F.col("content_type") == "show")).withColumn(
        "_dl", F.size("tokens"))
    spark = airings.sparkSession
    if not query:
        return spark.createDataFrame(
            [], "station_id string, step_id string, start_time timestamp, score double, "
                "rank int, title string, description string")
    stats = shows.agg(F.count("*").alias("n"), F.avg("_dl").alias("avgdl")).first()
    n_docs, avgdl = stats["n"], stats["avgdl"]
    if not n_docs:
        return spark.createDataFrame(
            [], "station_id string, step_id string, start_time timestamp, score double, "
                "rank int, title string, description string")
    q = F.array(*[F.lit(t) for t in query])
    key = ["station_id", "step_id", "start_time"]
    hits = (shows.select(*key, "_dl", "title", "description",
                         F.explode(F.filter("tokens", lambda t: F.array_contains(q, t))).alias("term"))
            .groupBy(*key, "term").agg(F.count("*").alias("tf"), F.first("_dl").alias("_dl"),
                                       F.first("title").alias("title"),
                                       F.first("description").alias("description")))
    df = hits.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + K1 * (1 - B + B * F.col("_dl") / F.lit(avgdl))
    scored = (hits.join(df, "term")
              .withColumn("_s", idf * F.col("tf") * (K1 + 1) / norm)
              .groupBy(*key).agg(F.sum("_s").alias("score"), F.first("title").alias("title"),
                                 F.first("description").alias("description")))
    order = [F.col("score").desc(), F.col("station_id"), F.col("step_id"), F.col("start_time")]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "station_id", "step_id", "start_time", "score", "rank", "title", "description")


def _highlighter(query: list[str]):
    """A pandas UDF that wraps matching words; self-contained (standard library and
    ``regex`` only), so Python workers need nothing from this package."""
    wanted = frozenset(query)
    pattern = X.TOKEN_PATTERN
    ligatures = tuple(X.LIGATURES)

    @pandas_udf("string")
    def highlight(texts: pd.Series) -> pd.Series:
        import unicodedata

        import regex
        word = regex.compile(pattern)

        def fold(w):
            out = "".join(c for c in unicodedata.normalize("NFD", w.lower())
                          if not unicodedata.combining(c))
            for lig, rep in ligatures:
                out = out.replace(lig, rep)
            return out

        def mark(text):
            if text is None:
                return None
            return word.sub(lambda m: f"<em>{m.group(0)}</em>" if fold(m.group(0)) in wanted
                            else m.group(0), text)
        return texts.map(mark)
    return highlight


def highlight_matches(airings: DataFrame, terms=("Climat", "forêt"), k: int = 10) -> DataFrame:
    """Search hits with matching words wrapped in ``<em>``, original spelling kept.

    Highlighting runs only on the ``k`` hits, as an Arrow-batched pandas UDF that
    applies the same folding as the analyser to each word of the original text.
    """
    hl = _highlighter(X.analyze_terms(terms))
    return _ranked(airings, terms, k).select(
        "station_id", "step_id", "start_time", "rank", hl("title").alias("title_hl"),
        hl("description").alias("description_hl"))
