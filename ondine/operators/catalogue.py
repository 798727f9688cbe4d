"""The network's catalogue, gathered from the programme grids.

Grids name shows, episodes, podcasts, tracks and taxonomy nodes again and again. The catalogue
has one row for each of them, with its latest title and parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine import schemas
from ondine.operators.airings import with_airing_key

TAXONOMY_KINDS = ("theme", "tag", "dossier")
KINDS = ("show", "episode", "podcast", "track", *TAXONOMY_KINDS)


def _text(value):
    """The text, or null for an empty one."""
    return F.when(value != "", value)


def mentions(steps: DataFrame) -> DataFrame:
    """One row per object that a grid step names, with the step's airing and its own place.

    ``steps`` comes from :func:`ondine.operators.collect.explode_steps`. Objects without an id
    are left out. Of an airing's identity both columns are null when the step has none.
    """
    parsed = steps.withColumn("_s", F.from_json("step_raw", schemas.STEP))
    diffusion, track = F.col("_s.diffusion"), F.col("_s.track")
    show, podcast = diffusion["show"], diffusion["podcastEpisode"]
    episode_id = _text(diffusion["id"])

    def named(kind, found, parent=None):
        return F.struct(F.lit(kind).alias("kind"), _text(found["id"]).alias("id"), found["title"].alias("title"),
                        (F.lit(None).cast("string") if parent is None else parent).alias("parent_id"))

    nodes = F.transform(
        F.filter(diffusion["taxonomiesConnection"]["edges"], lambda e: e["node"]["type"].isin(*TAXONOMY_KINDS)),
        lambda e: F.struct(e["node"]["type"].alias("kind"), _text(e["node"]["path"]).alias("id"),
                           e["node"]["title"].alias("title"), F.lit(None).cast("string").alias("parent_id")))
    things = F.array(named("show", show), named("episode", diffusion, _text(show["id"])),
                     named("podcast", podcast, episode_id), named("track", track))
    none = F.array().cast("array<struct<kind:string,id:string,title:string,parent_id:string>>")
    started = F.when(F.col("_s.start") != 0, F.col("_s.start")).cast("string")
    keyed = with_airing_key(parsed.select(
        "station_id", "polled_at", "step_pos", F.col("_s.id").alias("step_id"), started.alias("broadcast_start"),
        episode_id.alias("episode_id"), F.concat(things, F.coalesce(nodes, none)).alias("_things")), keep_all=True)
    return (keyed.select("station_id", "polled_at", "step_pos", "step_id", "start_key", "episode_id",
                         F.posexplode("_things").alias("place", "_thing"))
            .select("*", "_thing.*").drop("_thing").filter("id is not null"))


def catalogue(found: DataFrame) -> DataFrame:
    """One row per kind and id of :func:`mentions`.

    Title and parent are those of the latest mention. ``airings`` counts the different airings
    that name the object. Mentions are first put together by airing, so a theme that a third of
    all airings carry is counted on all machines.
    """
    latest = F.max(F.struct("polled_at", "station_id", "step_pos", "place", "title", "parent_id"))
    by_airing = found.groupBy("kind", "id", "station_id", "step_id", "start_key").agg(
        latest.alias("latest"), F.min("polled_at").alias("first_seen"))
    airing = F.when(F.col("step_id").isNotNull() | F.col("start_key").isNotNull(), 1)
    return (by_airing.groupBy("kind", "id")
            .agg(F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"),
                 F.count(airing).alias("airings"))
            .select("kind", "id", "latest.parent_id", "latest.title", "first_seen",
                    F.col("latest.polled_at").alias("last_seen"), "airings"))


def episode_links(found: DataFrame) -> DataFrame:
    """Which themes, tags and dossiers episodes carry, with the first and last time seen."""
    return (found.filter(F.col("kind").isin(*TAXONOMY_KINDS) & F.col("episode_id").isNotNull())
            .groupBy("episode_id", "kind", "id")
            .agg(F.min("polled_at").alias("first_seen"), F.max("polled_at").alias("last_seen")))
