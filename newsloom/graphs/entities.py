"""Entity co-occurrence graph, with edges weighted by the number of articles that mention both entities."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.operators.names import entity_mentions, count_entity_pairs
from newsloom.session import checkpoint, spool

# Iterations between checkpoints share one query plan, so they reuse a single shuffle of the edges.
_ITERATIONS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class MentionGraph:
    """Co-occurrence graph in which entities mentioned by exactly the same articles are merged into one node.

    A long list of names that appear nowhere else becomes a single node instead of a quadratic number of edges.

    ``members`` maps each ``entity`` to its ``node``. Node IDs are ordered by each node's smallest entity name.
    ``links`` holds ``(node, size, neighbour, weight)`` edges in both directions, where ``size`` is the node's
    member count and ``weight`` is the edge weight between any one member of each node. Every node also has a
    self-loop that carries the weight between two of its members.
    """

    members: DataFrame
    links: DataFrame

    @classmethod
    def build(cls, articles: DataFrame) -> "MentionGraph":
        mentions = entity_mentions(articles, "article_id")
        # Order-independent 128-bit hash of the set of article IDs.
        article_set_hash = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "article_id")) for seed in (1, 2))
        ).alias("listed_by")
        entity_stats = checkpoint(
            mentions.groupBy("entity").agg(
                F.count("*").alias("weight"), article_set_hash
            )
        )
        nodes = spool(
            entity_stats.groupBy("listed_by", "weight")
            .agg(F.min("entity").alias("entity"), F.count("*").alias("size"))
            .orderBy("entity")
            .withColumn("node", F.monotonically_increasing_id())
        )
        node_mentions = skew_join(mentions, nodes, ["entity"]).selectExpr(
            "article_id", "node AS entity"
        )
        cross_edges = count_entity_pairs(node_mentions).selectExpr(
            "stack(2, entity_a, entity_b, entity_b, entity_a) AS (node, neighbour)",
            "together AS weight",
        )
        self_loops = nodes.selectExpr("node", "size", "node AS neighbour", "weight")
        edges = spool(
            skew_join(cross_edges, nodes.select("node", "size"), ["node"]).unionByName(
                self_loops
            )
        )
        members = skew_join(
            entity_stats, nodes.select("listed_by", "node"), ["listed_by"]
        ).select("entity", "node")
        return cls(members, edges)


def page_rank(
    graph: MentionGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each entity's degree (``neighbours``) and weighted PageRank ``score``. The scores sum to 1."""
    # "senders" is the number of the node's members that are adjacent to one member of the neighbour.
    edges = graph.links.withColumn(
        "senders", F.expr("if(node = neighbour, size - 1, size)")
    )
    degrees = checkpoint(
        edges.groupBy(F.col("neighbour").alias("node")).agg(
            F.expr("max(size) FILTER (WHERE node = neighbour) AS entities"),
            F.expr("sum(senders) AS neighbours"),
            F.expr("sum(senders * weight) AS strength"),
        )
    )
    num_entities, num_dangling = degrees.agg(
        F.sum("entities"), F.count_if(F.col("neighbours") == 0)
    ).first()
    share = F.expr("zeroifnull(try_divide(senders * weight, strength)) AS share")
    transitions = spool(
        _join_node_values(edges, degrees).select("node", "neighbour", share)
    )

    # Dangling entities (no edges) receive only the base score, so the rank they redistribute can be derived
    # from the previous base score without scanning the scores.
    uniform_score = base_score = 1 / (num_entities or 1)
    scores = degrees.select("node", F.lit(uniform_score).alias("score"))
    dst_node = F.col("neighbour").alias("node")
    incoming_score = damping * F.sum(F.col("share") * F.col("score"))
    for iteration in range(1, iterations + 1):
        base_score = uniform_score * (1 - damping + damping * num_dangling * base_score)
        contribs = _join_node_values(transitions, scores)
        scores = _checkpoint_periodically(
            contribs.groupBy(dst_node).agg(
                (incoming_score + base_score).alias("score")
            ),
            iteration,
        )
    return _join_node_values(graph.members, degrees.join(scores, "node")).select(
        "entity", "neighbours", "score"
    )


def detect_communities(graph: MentionGraph, iterations: int = 10) -> DataFrame:
    """Return each entity's ``community`` and its size (``members``) using synchronous label propagation.

    Each neighbour votes for its label with the edge weight. An entity also votes for its own label with its
    maximum edge weight, which stops two entities from swapping labels indefinitely. Ties go to the smallest label.
    """
    self_votes = graph.links.groupBy("neighbour").agg(
        F.expr("neighbour AS node"),
        F.expr("max(size) FILTER (WHERE node = neighbour) AS size"),
        F.expr("max(if(node != neighbour OR size > 1, weight, 0)) AS weight"),
    )
    edges = spool(graph.links.filter("node != neighbour").unionByName(self_votes))
    votes = F.expr("sum(size * weight) AS votes")
    top_label = F.expr("min_by(label, struct(-votes, label)) AS label")

    def select_top_labels(vote_totals: DataFrame) -> DataFrame:
        return (
            vote_totals.groupBy("neighbour")
            .agg(top_label)
            .withColumnRenamed("neighbour", "node")
        )

    # Initially each member of a node has its own label. Only the smallest can win, and it gets one member's vote.
    labels = select_top_labels(
        edges.selectExpr("neighbour", "node AS label", "weight AS votes")
    )
    for iteration in range(2, iterations + 1):
        messages = _join_node_values(edges, labels)
        labels = _checkpoint_periodically(
            select_top_labels(messages.groupBy("neighbour", "label").agg(votes)),
            iteration,
        )

    labelled = checkpoint(_join_node_values(graph.members, labels))
    sizes = labelled.groupBy("label").agg(F.count("*").alias("members"))
    names = labelled.groupBy(F.col("node").alias("label")).agg(
        F.min("entity").alias("community")
    )
    return skew_join(labelled, sizes.join(names, "label"), ["label"]).select(
        "entity", "community", "members"
    )


def _join_node_values(df: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join a narrow table on ``node``, using a shuffle hash join to avoid sorting all edges in every iteration."""
    return skew_join(df, node_values.hint("shuffle_hash"), ["node"])


def _checkpoint_periodically(df: DataFrame, iteration: int) -> DataFrame:
    return checkpoint(df) if iteration % _ITERATIONS_PER_CHECKPOINT == 0 else df
