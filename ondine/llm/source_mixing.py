"""Mix sources to target weights: capped water-filling and seeded repetitions.

Each source gets a share of the budget in proportion to its weight, but no more than a
number of epochs over its own text. What a capped source can't use is shared again among
the others. Whole epochs repeat every document; the rest is sampled. Everything runs in
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ondine.llm.fields import fields
from ondine.session import keep_table, scratch_tables

#: Multiples of this, modulo 1, fill the range from 0 to 1 evenly.
GOLDEN = 0.6180339887498949
#: Documents of one source are sampled in groups of about this size.
GROUP_DOCS = 200
WORD = r"[^\x20\x09-\x0D]+"


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the budget by ``weight``, capped at ``max_epochs * source_size``.

    Sources are taken in the order in which a rising level of words per weight reaches their
    caps. For each, the level follows from what those before it leave, as if all from it on
    stayed below their caps; the highest of these levels is the one that holds. ``sources`` has
    one row per source. A source with weight 0 or without text gets 0.
    """
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(float(budget)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = (sources.withColumn("cap", cap).where("weight > 0 and cap > 0")
              .withColumn("level", left / F.sum("weight").over(onward)))
    level = levels.agg(F.max("level").alias("level"))
    target = F.when((F.col("weight") > 0) & (cap > 0), F.least(cap, F.col("weight") * F.col("level"))).otherwise(0.0)
    return sources.join(F.broadcast(level), F.lit(True)).withColumn("target", target).drop("level")


def _sampled(docs: F.Column) -> F.Column:
    """Keys of the documents that get one more repetition.

    ``docs`` are structs, longest first, with ``size, draw, key`` and the ``share`` of all
    their words to take. Each is taken with about that probability, more rarely while more
    than the share has been taken and the other way round; the shorter documents thus even
    out what the longer ones left, and the total comes near the share.
    """
    start = F.struct(F.lit(0.0).alias("over"), F.array().cast("array<long>").alias("keys"))

    def step(state: F.Column, doc: F.Column) -> F.Column:
        take = state["over"] < doc["size"] * (doc["share"] - doc["draw"])
        return F.struct(
            (state["over"] + F.when(take, doc["size"]).otherwise(0.0) - doc["size"] * doc["share"]).alias("over"),
            F.when(take, F.array_append(state["keys"], doc["key"])).otherwise(state["keys"]).alias("keys"))

    return F.aggregate(docs, start, step, lambda state: state["keys"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, cycle: tuple[float, ...] = (1.0,),
                budget_share: float = 1.0, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how often each document is repeated so that sources meet their weights.

    ``weights`` has ``source, weight``; a source that it lacks gets 0. Without it, sources in
    code-point order (null last) take the weights of ``cycle`` in turn. The budget is
    ``budget_share`` times all words. Returns the columns of ``docs`` and ``size`` (words),
    ``source_size, target`` (its source's, in words) and ``copies`` (int, at most
    ``max_epochs`` rounded up); columns of ``docs`` with these names are replaced.

    The result depends on the rows and the seed only. Null and empty texts have size 0 and
    follow their source's whole epochs. Exact copies of a row are sampled one by one, so their
    numbers of copies may differ by one. A null source is a source of its own. An empty table stays empty.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in added]
    packed = docs.select(F.struct(*fields(kept)).alias("doc"), F.col("source").alias("of"),
                         F.xxhash64("doc_id", "text").alias("key"),
                         F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    with scratch_tables(docs.sparkSession, "source-mixing") as keep:
        sizes = keep(packed.select("of", "key", "size"))
        totals = sizes.groupBy(F.col("of").alias("source")).agg(
            F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
        if weights is None:
            place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
            weighed = totals.withColumn("weight", F.element_at(
                F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int")))
        else:
            weighed = (totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source"), "left")
                       .select("t.*", F.coalesce(F.col("w.weight").cast("double"), F.lit(0.0)).alias("weight")))
        budget = budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
        plan = keep_table(water_fill(weighed, budget, max_epochs).withColumn(
            "epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
            "source-mixing")

        # A large source is sampled in many groups, so none gathers in one task.
        draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
        group = F.floor(F.pmod(F.xxhash64("key", F.lit(seed), F.lit("group")), F.lit(1 << 30))
                        / (1 << 30) * F.ceil(F.col("docs") / GROUP_DOCS))
        open_share = F.col("epochs") - F.floor("epochs")
        sampled = keep(sizes.where("size > 0").groupBy("of", "key", "size").agg(F.count(F.lit(1)).alias("rows"))
                       .join(plan, F.expr("of <=> source")).where(open_share > 0))
        one_more = keep_table(
            sampled.where("rows = 1").groupBy("of", group.alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("size").cast("double").alias("size"), draw.alias("draw"), "key",
                open_share.alias("share"))), asc=False).alias("docs"))
            .select(F.explode(_sampled(F.col("docs"))).alias("key"), F.lit(1.0).alias("more"))
            .unionByName(sampled.where("rows > 1").select("key", open_share.alias("more"))), "source-mixing")
    # Copies of a row follow each other after the join, so this takes their share of them.
    more = (F.monotonically_increasing_id() * GOLDEN) % 1 < F.coalesce("more", F.lit(0.0))
    return (packed.hint("merge").join(one_more, "key", "left").join(plan, F.expr("of <=> source"), "left")
            .select(*[F.col("doc")[c].alias(c) for c in kept], "size", "source_size", "target",
                    (F.floor("epochs") + more.cast("int")).cast("int").alias("copies")))
