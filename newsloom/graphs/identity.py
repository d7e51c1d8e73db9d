"""Article identity resolution across repeated polls, edits, URL changes and syndication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import digest
from newsloom.graphs.components import connected_components, with_component
from newsloom.operators.joins import skew_join
from newsloom.operators.versions import ARRIVAL_ORDER
from newsloom.records import BLANK_CONTENTS
from newsloom.session import checkpoint


def resolve_identities(articles: DataFrame) -> DataFrame:
    """Cluster rows transitively by URL or content, returning each row's ``original_id`` and cluster size (``members``).

    Rows that share a match key are linked to one hub row instead of pairwise, so there is at most one edge per
    row and key.
    """
    url_key = F.when(F.col("url") != "", F.concat(F.lit(b"u"), digest("url")))
    content_key = F.when(
        ~F.col("content").isin(*BLANK_CONTENTS),
        F.concat(F.lit(b"c"), digest("content")),
    )
    match_keys = checkpoint(
        articles.select(
            "article_id", F.explode(F.array(url_key, content_key)).alias("trait")
        ).dropna()
    )
    hubs = (
        match_keys.groupBy("trait")
        .agg(F.min("article_id").alias("hub"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    components = connected_components(
        skew_join(match_keys, hubs, ["trait"]).select("article_id", "hub")
    )
    nodes = articles.select(*ARRIVAL_ORDER, F.col("article_id").alias("node"))
    members = checkpoint(with_component(nodes, components, "identity"))
    summary = members.groupBy("identity").agg(
        F.min_by("article_id", F.struct(*ARRIVAL_ORDER)).alias("original_id"),
        F.count("*").alias("members"),
    )
    return skew_join(members, summary, ["identity"]).select(
        "article_id", "original_id", "members"
    )
