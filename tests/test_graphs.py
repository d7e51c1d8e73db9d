import random
from itertools import pairwise

import pytest

from newsloom.graphs import queries
from newsloom.graphs.components import connected_components
from newsloom.graphs.entities import MentionGraph, detect_communities, page_rank
from newsloom.graphs.stories import cluster_stories
from tests.support import plain_graphs
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_dicts,
    read_rows,
    collect_sorted_rows,
    table,
)


@pytest.mark.parametrize(
    ("query", "brute_force"),
    [
        (queries.article_identity, plain_graphs.identities),
        (queries.story_clusters, plain_graphs.stories),
        (queries.entity_rank, plain_graphs.page_rank),
        (queries.entity_communities, plain_graphs.communities),
        (queries.entity_hops, plain_graphs.hops),
    ],
)
def test_query_matches_brute_force(spark, data_dir, query, brute_force):
    assert_same_rows(
        query(spark, data_dir), brute_force(read_rows(data_dir, "warehouse_articles"))
    )


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, unhelpful
):
    nodes = random.Random(3).sample(range(-400, 400), 800)
    edges = [
        *pairwise(nodes[:500]),
        *((nodes[500], leaf) for leaf in nodes[500:790]),
        (nodes[795], nodes[795]),
    ]
    expected = [
        (node, min(members))
        for members in plain_graphs.components(nodes, edges)
        for node in members - {min(members)}
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a long, b long")),
        expected,
    )


def test_story_window_is_24_hours_inclusive(spark):
    timestamps = [at(hours=1), at(hours=25), at(hours=49, microseconds=1)]
    articles = table(
        spark,
        "warehouse_articles",
        [{"entities": list("abc"), "ingest_ts": ts} for ts in timestamps],
    )
    assert collect_sorted_rows(cluster_stories(articles), "article_id", "story_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_story_clustering_handles_long_entity_lists(spark):
    rng = random.Random(5)
    entity_lists = [
        range(2000),
        range(1997, 4000),
        range(3998, 6000),
        range(1, 2000),
        [5998, 5999, 4500],
        [7, 8, 5000],
    ]
    entity_lists += [
        rng.sample(range(7000, 7040), rng.choice([3, 4, 5, 12])) for _ in range(150)
    ]
    rows = [
        {"entities": list(map(str, names)), "ingest_ts": at(hours=3 * index)}
        for index, names in enumerate(entity_lists)
    ]
    articles = table(spark, "warehouse_articles", rows)
    assert_same_rows(
        cluster_stories(articles), plain_graphs.stories(collect_dicts(articles))
    )


def test_near_duplicate_entity_lists_form_one_story_at_scale(spark):
    """Naive enumeration would produce about 200 million article pairs and as many entity triples."""
    articles = spark.range(20_000).selectExpr(
        "id AS article_id",
        "string(id % 7) AS source",
        "timestamp_seconds(id * 10) AS ingest_ts",
        "transform(array_append(sequence(-40, -1), int(id / 2)), name -> string(name)) AS entities",
    )
    assert collect_sorted_rows(
        cluster_stories(articles)
        .select("story_id", "story_size", "story_sources")
        .distinct()
    ) == [(0, 20_000, 7)]


def test_equivalent_entities_share_a_node_without_changing_results(spark):
    members = [f"member {number}" for number in range(200)]
    entity_lists = [
        [*members, "a"],
        [*members[:150], "z"],
        ["a", "b"],
        ["a", "b"],
        ["b", "z"],
        ["x", "y"],
        ["alone"],
        ["alone"],
    ]
    articles = table(
        spark, "warehouse_articles", [{"entities": names} for names in entity_lists]
    )
    graph = MentionGraph.build(articles)
    assert graph.links.count() < 25
    assert_same_rows(page_rank(graph), plain_graphs.page_rank(collect_dicts(articles)))
    assert_same_rows(
        detect_communities(graph), plain_graphs.communities(collect_dicts(articles))
    )
