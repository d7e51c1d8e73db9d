"""Entry points that run each approximate query against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.cleaning import clean_field
from newsloom.sketches import estimates
from newsloom.sketches.related import related_articles
from newsloom.sketches.seen_urls import build_url_bloom_filter, with_maybe_seen
from newsloom.sources.inputs import Inputs
from newsloom.sources.store import Store


def approx_distinct_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct URLs per day and trailing week from stored daily sketches."""
    daily_sketches = estimates.daily_url_summaries(
        Inputs(spark, data_dir).read("warehouse_articles")
    )
    return estimates.rolling_distinct_urls(
        Store.scratch(spark).save_result("daily_url_summaries", daily_sketches)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of article length per source."""
    return estimates.length_quantiles(
        Inputs(spark, data_dir).read("warehouse_articles")
    )


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with at least 0.2% of all mentions, using bounded memory."""
    return estimates.frequent_entities(
        Inputs(spark, data_dir).read("warehouse_articles")
    )


def approx_seen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw article URLs that may already be in the warehouse, using only a stored Bloom filter."""
    inputs = Inputs(spark, data_dir)
    bloom_filter = Store.scratch(spark).save_result(
        "loaded_url_filter", build_url_bloom_filter(inputs.read("warehouse_articles"))
    )
    raw_urls = (
        inputs.read("raw_articles")
        .select("article_id", clean_field("url").alias("url"))
        .filter(F.col("url") != "")
    )
    return with_maybe_seen(raw_urls, bloom_filter)


def approx_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-source article pairs whose name sets have a Jaccard similarity of at least 0.7."""
    return related_articles(Inputs(spark, data_dir).read("warehouse_articles"))
