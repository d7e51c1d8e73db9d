"""Story clustering: connected components of articles that share at least three entities within 24 hours.

Only connectivity matters, so far fewer edges are generated than there are matching pairs:

* Articles with the same day and names are merged into a single node up front.
* Matching nodes are found by blocking on their rarest shared name, the *anchor*.
* An anchor's nodes are grouped by each triple of names that starts with it. All nodes with the same triple and
  day link to one hub, and each hub links to the next day's. The cost is linear however frequent the triple is.
* Long name lists generate many triples, so anchors with few nodes but long lists use pairwise comparison
  instead. The cheaper strategy is chosen per anchor, and both are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.text import distinct_names
from newsloom.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
)
from newsloom.graphs.components import connected_components, with_component
from newsloom.operators.joins import skew_join
from newsloom.operators.names import sort_names_by_frequency
from newsloom.session import checkpoint, spool

MIN_SHARED_NAMES = 3
_NODE_COLUMNS = ("node", "day", "first_ts", "last_ts")


def cluster_stories(articles: DataFrame) -> DataFrame:
    """Return each article with its story's ID (the smallest article ID), size, source count and start time."""
    article_names = articles.select(
        "article_id",
        "source",
        "ingest_ts",
        period_index("ingest_ts", DAY).alias("day"),
        F.sort_array(distinct_names("entities")).alias("names"),
    )
    nodes = spool(
        article_names.filter(F.size("names") >= MIN_SHARED_NAMES)
        .groupBy("day", "names")
        .agg(
            F.min("article_id").alias("node"),
            F.min("ingest_ts").alias("first_ts"),
            F.max("ingest_ts").alias("last_ts"),
        )
    )
    article_nodes = skew_join(article_names, nodes, ["day", "names"], "left").select(
        "article_id",
        "source",
        "ingest_ts",
        F.coalesce("node", "article_id").alias("node"),
    )
    members = checkpoint(
        with_component(
            article_nodes, connected_components(_build_edges(nodes)), "story_id"
        )
    )
    summary = members.groupBy("story_id").agg(
        F.count("*").alias("story_size"),
        F.count_distinct("source").alias("story_sources"),
        F.min("ingest_ts").alias("story_start"),
    )
    return skew_join(members, summary, ["story_id"]).select(
        "article_id", *summary.columns
    )


def _build_edges(nodes: DataFrame) -> DataFrame:
    candidates = spool(
        sort_names_by_frequency(nodes, min_lists=2).filter(
            F.size("names") >= MIN_SHARED_NAMES
        )
    )
    pairwise_anchors = spool(_select_pairwise_anchors(candidates))
    return _edges_by_triple(candidates, pairwise_anchors).union(
        _edges_by_pairwise_comparison(candidates, pairwise_anchors)
    )


def _anchor_positions() -> Column:
    return F.sequence(F.lit(0), F.size("names") - MIN_SHARED_NAMES)


def _select_pairwise_anchors(nodes: DataFrame) -> DataFrame:
    """Return ``(node, position, anchor)`` for anchors that have more triples than node pairs."""
    suffix_length = (F.size("names") - F.col("position") - 1).cast("double")
    anchors = nodes.withColumn("position", F.explode(_anchor_positions())).select(
        *_NODE_COLUMNS,
        "position",
        F.get("names", "position").alias("anchor"),
        (suffix_length * (suffix_length - 1) / 2).alias("triples"),
    )
    pairwise_savings = (
        anchors.groupBy("anchor", "day")
        .agg((F.sum("triples") - F.pow(F.count("*"), 2)).alias("saving"))
        .groupBy("anchor")
        .agg(F.sum("saving").alias("saving"))
        .filter(F.col("saving") > 0)
    )
    return skew_join(anchors.drop("triples"), pairwise_savings, ["anchor"], "left_semi")


def _edges_by_triple(nodes: DataFrame, pairwise_anchors: DataFrame) -> DataFrame:
    skipped_positions = pairwise_anchors.groupBy("node").agg(
        F.collect_list("position").alias("skipped")
    )
    suffixes = (
        nodes.join(skipped_positions, "node", "left")
        .withColumn(
            "position",
            F.explode(
                F.array_except(_anchor_positions(), F.coalesce("skipped", F.array()))
            ),
        )
        .selectExpr(*_NODE_COLUMNS, "slice(names, position + 1, size(names)) AS names")
    )
    # Near-duplicates differ in their rare names but share a suffix, so its triples are generated only once.
    distinct_suffixes, suffix_edges = _merge_within_day(checkpoint(suffixes))
    triples = (
        distinct_suffixes.selectExpr(
            "*", "explode(sequence(1, size(names) - 2)) AS second"
        )
        .selectExpr("*", "explode(sequence(second + 1, size(names) - 1)) AS third")
        .selectExpr(
            *_NODE_COLUMNS, "array(names[0], names[second], names[third]) AS names"
        )
    )
    hubs, triple_edges = _merge_within_day(triples)
    triple_window = Window.partitionBy("names").orderBy("day")
    is_within_one_day = _within_one_day(
        F.lag("last_ts").over(triple_window), F.col("first_ts")
    )
    cross_day_edges = hubs.select(
        "node", F.when(is_within_one_day, F.lag("node").over(triple_window))
    )
    return suffix_edges.union(triple_edges).union(cross_day_edges)


def _merge_within_day(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group nodes by ``day`` and ``names``, returning one hub per group and the member-to-hub edges."""
    hubs = checkpoint(
        nodes.groupBy("day", "names").agg(
            F.min("node").alias("node"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count("*").alias("members"),
        )
    )
    members = nodes.selectExpr("day", "names", "node AS member")
    return hubs, skew_join(
        members, hubs.filter("members > 1"), ["day", "names"]
    ).select("member", "node")


def _edges_by_pairwise_comparison(
    nodes: DataFrame, pairwise_anchors: DataFrame
) -> DataFrame:
    earlier = pairwise_anchors.select(
        "anchor",
        F.col("node").alias("node_a"),
        "last_ts",
        F.posexplode(F.array("day", F.col("day") + 1)).alias("days_later", "day"),
    )
    later = pairwise_anchors.select(
        "anchor", "day", F.col("node").alias("node_b"), "first_ts"
    )
    pairs = (
        skew_join(earlier, later, ["anchor", "day"])
        .filter((F.col("days_later") == 1) | (F.col("node_a") < F.col("node_b")))
        .filter(_within_one_day(F.col("last_ts"), F.col("first_ts")))
        .select("node_a", "node_b")
        .distinct()
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            nodes.select("node", "names").toDF(f"node_{side}", f"names_{side}"),
            [f"node_{side}"],
        )
    return pairs.filter(
        F.size(F.array_intersect("names_a", "names_b")) >= MIN_SHARED_NAMES
    ).select("node_a", "node_b")


def _within_one_day(start_ts: Column, end_ts: Column) -> Column:
    return micros_between(start_ts, end_ts) <= DAY * MICROS_PER_SECOND
