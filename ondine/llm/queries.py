"""The jobs over a folder of tables: ``documents, pages, embeddings, benchmark, labels``.

Each takes ``(spark, root)`` and returns one table for all rows of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine.llm.centroid_clusters import cluster_vectors
from ondine.llm.decontamination import with_leaks
from ondine.llm.hard_negatives import hard_negatives
from ondine.llm.jaccard_join import near_copies
from ondine.llm.language_id import fit_languages, language_of
from ondine.llm.line_dedup import remove_repeated_lines
from ondine.llm.quality_classifier import fit_quality, quality_of
from ondine.llm.samples import labelled_sample
from ondine.llm.source_mixing import mix_sources
from ondine.llm.top_k_search import top_k
from ondine.llm.toxicity import fit_chain, toxicity_of
from ondine.llm.url_filter import judge_urls
from ondine.llm.word_bpe import default_vocabulary, encode_texts, read_vocabulary

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Labelled texts, toxic and others each, from which toxicity is learned, about.
TOXICITY_TEXTS = 8000
#: Documents under this quality are rejected.
LEAST_QUALITY = 0.7
#: Weights that the sources take in turn, and the mix's size as a share of all words.
MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS = (3.0, 1.0, 2.0), 1.5, 2.0


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """A document's fold for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages of lines that an earlier one has."""
    return remove_repeated_lines(_table(spark, root, "documents")).select("doc_id", "removed_lines", "text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth id."""
    rows = _table(spark, root, "embeddings").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    scaled = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        "embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    return top_k(scaled, scaled.where("vec_id % 100 = 0"), k=10)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_copies(_table(spark, root, "documents"), n_words=3, percent=90)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents: where, and after how many edits."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return (with_leaks(docs, _table(spark, root, "benchmark"))
            .select("doc_id", F.inline("leaks")))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict under the allow and block rules."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from two of three folds."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(model)("text").alias("found")).select(
        "doc_id", "held_out", "found.*")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mix_sources(_table(spark, root, "documents"), cycle=MIX_WEIGHTS, budget_share=MIX_SHARE,
                       max_epochs=MIX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chances of being toxic: by language, then overall.

    The labels don't tell kinds of toxicity apart, so the languages in which documents were
    labelled toxic serve as the chain's first categories: the eight with most of them, and
    ``toxic_other`` for all further ones and for documents without a language. Codes that
    differ only in case or signs, like pt-BR and pt_br, are one language.
    """
    code = F.regexp_replace(F.lower("lang"), "[^a-z0-9]+", "_")
    docs = _table(spark, root, "documents").select("doc_id", "text", code.alias("lang"))
    labelled = labelled_sample(docs, _table(spark, root, "labels").select(
        "doc_id", "toxic"), "toxic", TOXICITY_TEXTS)
    found = [r["lang"] for r in labelled.where("toxic = 1").groupBy("lang").count()
             .orderBy(F.col("lang").isNull(), F.desc("count"), "lang").limit(9).collect()]
    langs = [lang for lang in found if lang is not None][:8]
    by_lang = {f"toxic_{lang}": F.when(F.col("lang") == lang, F.col("toxic")).otherwise(0) for lang in langs}
    if len(found) > len(langs):
        by_lang["toxic_other"] = F.when(F.col("lang").isin(langs), 0).otherwise(F.col("toxic"))
    chain = fit_chain(labelled.withColumns(by_lang), [*by_lang, "toxic"], weight="weight")
    return (docs.select("doc_id", toxicity_of(chain)("text").alias("chance"))
            .select("doc_id", (F.col("chance.toxic") >= 0.5).alias("is_toxic"), "chance.*"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from the labels of three of four folds."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    net = fit_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_of(net)("text").alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= LEAST_QUALITY, 1).otherwise(0)))


def encoded_texts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text decoded from them.

    ``vocabulary`` is the path of a vocabulary file.
    """
    found = encode_texts(_table(spark, root, "documents"), read_vocabulary(vocabulary or default_vocabulary()))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _whole_vectors(spark: SparkSession, root: str, scale: int) -> DataFrame:
    """``embeddings`` with ``vector``: every component times ``scale``, rounded down.

    Vectors that are null, or hold null or non-finite components, are left out.
    """
    rows = _table(spark, root, "embeddings").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    return rows.withColumn("vector", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector and its five best positives.

    A seventh of the labels are changed first, as if mislabelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_whole_vectors(spark, root, 256).withColumn("label", label), "vec_id % 50 = 0")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster among 16, with a digest of the cluster's centroid."""
    found = cluster_vectors(_whole_vectors(spark, root, 64))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
