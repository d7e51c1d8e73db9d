"""Approximate aggregates using Spark's mergeable sketches. Only bounded-size sketches are shuffled, not raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import utc_date
from newsloom.operators.names import entity_mentions

# 2**14 registers: at most 8 KB per sketch, for a standard error below 1%.
HLL_LOG_REGISTERS = 14
WEEK_DAYS = 7

PERCENTILES = (50, 90, 99)
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4000

# Per-task sketches are first merged into this many groups to limit merge fan-in on large tables.
MERGE_GROUPS = 1024


def daily_url_summaries(articles: DataFrame) -> DataFrame:
    """Count ``articles`` with a URL and build a HyperLogLog sketch (``summary``) of the URLs, per source and day."""
    return (
        articles.filter(F.col("url") != "")
        .groupBy("source", utc_date("ingest_ts").alias("day"))
        .agg(
            F.count("*").alias("articles"),
            F.hll_sketch_agg("url", HLL_LOG_REGISTERS).alias("summary"),
        )
    )


def rolling_distinct_urls(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs per source for each day and its trailing week, using only the daily sketches.

    A day may have several sketches, so late-arriving articles can be sketched separately and appended.
    """
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1)))
        )
        .groupBy("source", F.date_add("day", "days_later").alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("articles"))).alias("articles"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col("summary")))
            ).alias("day_urls"),
            F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("week_urls"),
        )
        .filter(F.col("articles").isNotNull())
    )


def length_quantiles(articles: DataFrame) -> DataFrame:
    """Estimate article length in ``words`` and in code points, per source and percentile ``pct``."""
    ranks = F.lit([percentile / 100 for percentile in PERCENTILES])
    lengths = {"words": F.col("word_count"), "chars": F.length("content")}
    sketches = [
        F.kll_sketch_agg_bigint(value, QUANTILE_SKETCH_SIZE).alias(name)
        for name, value in lengths.items()
    ]

    def estimate_quantiles(name: str) -> Column:
        merged = F.kll_merge_agg_bigint(name, QUANTILE_SKETCH_SIZE)
        return (
            F.kll_sketch_get_quantile_bigint(merged, ranks)
            .cast("array<int>")
            .alias(name)
        )

    return (
        _with_merge_group(articles)
        .groupBy("source", "merge_group")
        .agg(F.count("*").alias("articles"), *sketches)
        .groupBy("source")
        .agg(F.sum("articles").alias("articles"), *map(estimate_quantiles, lengths))
        .select(
            "source",
            "articles",
            F.inline(
                F.arrays_zip(F.lit(list(PERCENTILES)).alias("pct"), "words", "chars")
            ),
        )
        .select("source", "pct", "articles", "words", "chars")
    )


def frequent_entities(articles: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every entity with at least ``share`` of all mentions, and none below ``share / 2``.

    A frequent-items sketch with M counters has an error of at most 3.5 / M of the total. With M = 40 / share, that
    is below share / 10, so a threshold of 0.75 * share safely separates the two groups.
    """
    num_counters = int(40 / share)
    top_k = int(2 / share)
    return (
        _with_merge_group(entity_mentions(articles))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(entity, {num_counters})").alias("sketch"),
            F.count("*").alias("mentions"),
        )
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark fails to serialize.
        .groupBy(F.lit("all").alias("merge_group"))
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
            ).alias("top"),
            F.sum("mentions").alias("total_mentions"),
        )
        .select(F.inline("top").alias("entity", "mentions"), "total_mentions")
        .filter(F.col("mentions") >= 0.75 * share * F.col("total_mentions"))
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
