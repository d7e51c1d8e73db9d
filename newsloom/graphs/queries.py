"""Entry points for the graph jobs. Each reads the warehouse articles from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.graphs.entities import MentionGraph, detect_communities, page_rank
from newsloom.graphs.hops import hops_from_top_entity
from newsloom.graphs.identity import resolve_identities
from newsloom.graphs.stories import cluster_stories
from newsloom.sources.inputs import Inputs


def article_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each warehouse row to the earliest row of the same article, matching on URL or content."""
    return resolve_identities(Inputs(spark, data_dir).read("warehouse_articles"))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster warehouse articles into stories by linking those that share at least three entities within 24 hours."""
    return cluster_stories(Inputs(spark, data_dir).read("warehouse_articles"))


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank in the co-occurrence graph."""
    return page_rank(
        MentionGraph.build(Inputs(spark, data_dir).read("warehouse_articles"))
    )


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of entities that frequently co-occur."""
    return detect_communities(
        MentionGraph.build(Inputs(spark, data_dir).read("warehouse_articles"))
    )


def entity_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable entity's distance from the most mentioned entity and its shortest-path predecessor."""
    return hops_from_top_entity(Inputs(spark, data_dir).read("warehouse_articles"))
