"""Prepare a training corpus: each stage takes all documents that the one before it kept."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ondine.llm.decontamination import with_leaks
from ondine.llm.fields import fields
from ondine.llm.jaccard_join import one_of_each
from ondine.llm.line_dedup import remove_repeated_lines
from ondine.llm.quality_classifier import fit_quality, quality_of
from ondine.llm.queries import LEAST_QUALITY, MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS
from ondine.llm.source_mixing import mix_sources
from ondine.session import keep_table, scratch_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects.

    All documents stay if the labelled ones aren't of both classes, since nothing can be learned then.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    net = fit_quality(docs, labels)
    return docs if net is None else docs.where(quality_of(net)("text") >= LEAST_QUALITY)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of several lines that an earlier document has."""
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", "text", F.struct(*fields(others)).alias("others"))
    return remove_repeated_lines(packed).select(
        *[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = with_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), name="found leaks")
    return found.where(F.size("found leaks") == 0).drop("found leaks")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources meet their weights.

    A last column, ``copy``, counts from 1. If ``docs`` has one of that name, it is ``copy_``.
    """
    name = "copy"
    while name in [c.lower() for c in docs.columns]:
        name += "_"
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", "text", "source", F.struct(*fields(others)).alias("others"))
    mixed = mix_sources(packed, cycle=MIX_WEIGHTS, budget_share=MIX_SHARE, max_epochs=MIX_EPOCHS)
    return mixed.where("copies > 0").select(
        *[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns],
        F.explode(F.sequence(F.lit(1), "copies")).alias(name))


STAGES = [
    ("quality", keep_good),
    ("repeated passages", remove_repeated_passages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaked),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *stages, (_, last) = STAGES
    with ExitStack() as tables:
        for _, stage in stages:
            keep = tables.enter_context(scratch_tables(spark, "corpus"))
            docs = keep(stage(spark, docs, sf_dir))
        return keep_table(last(spark, docs, sf_dir), "corpus")
