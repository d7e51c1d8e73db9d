"""Shortest paths from the most mentioned entity in the co-occurrence graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import distinct_names
from newsloom.operators.joins import skew_join
from newsloom.operators.names import entity_mentions
from newsloom.session import spool
from newsloom.sources.store import Store


def hops_from_top_entity(articles: DataFrame) -> DataFrame:
    """Return every entity reachable from the most mentioned one, with its distance in ``hops``.

    ``via`` is the entity's predecessor: its smallest-named neighbour one hop closer to the start.

    The breadth-first search runs on the bipartite graph of entities and distinct entity lists, so entity pairs
    are never materialized.
    """
    entity_lists = articles.groupBy(
        F.sort_array(distinct_names("entities")).alias("entities")
    ).agg(F.min("article_id").alias("list_id"))
    memberships = spool(
        entity_mentions(entity_lists.filter(F.size("entities") > 1), "list_id")
    )
    top_entity = (
        entity_mentions(articles)
        .groupBy("entity")
        .count()
        .orderBy(F.desc("count"), "entity")
        .limit(1)
    )

    levels = Store.scratch(articles.sparkSession).table("levels")
    levels.append(
        top_entity.select(
            "entity", F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
        )
    )
    for hops in count(1):
        recent_batches = levels.batches(last=2)
        frontier = levels.read(recent_batches[-1:])
        if frontier.isEmpty():
            return levels.read()
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        unvisited = _expand_frontier(frontier, memberships).join(
            levels.read(recent_batches), "entity", "left_anti"
        )
        levels.append(unvisited.withColumn("hops", F.lit(hops)))


def _expand_frontier(frontier: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return entities that share a list with a frontier entity, with the smallest such frontier entity as ``via``."""
    frontier_memberships = skew_join(memberships, frontier, ["entity"], "left_semi")
    frontier_lists = frontier_memberships.groupBy("list_id").agg(
        F.min("entity").alias("via")
    )
    return (
        skew_join(memberships, frontier_lists, ["list_id"])
        .groupBy("entity")
        .agg(F.min("via").alias("via"))
    )
