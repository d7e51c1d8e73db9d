"""Reports comparing sources by syndication, entity overlap and ingestion lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import digest
from newsloom.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from newsloom.operators.dates import FORMATS_WITH_TIME, with_published_at
from newsloom.operators.joins import skew_join
from newsloom.operators.names import entity_mentions
from newsloom.operators.ranking import first_per_group
from newsloom.operators.running import range_partition_rows, with_running_aggregates
from newsloom.operators.versions import ARRIVAL_ORDER
from newsloom.records import BLANK_CONTENTS
from newsloom.session import checkpoint, spool
from newsloom.settings import DEFAULTS, Settings


def syndication(articles: DataFrame) -> DataFrame:
    """For each source pair, count the texts the ``follower`` carried after the ``origin`` and measure the delay."""
    first_seen = checkpoint(
        articles.filter(~F.col("content").isin(*BLANK_CONTENTS))
        .groupBy(digest("content").alias("text"), "source")
        .agg(F.min("ingest_ts").alias("since"))
    )
    origins = first_per_group(first_seen, ["text"], ["since", "source"]).toDF(
        "text", "origin", "origin_since"
    )
    delay = micros_between("origin_since", "since") / MICROS_PER_SECOND
    return (
        skew_join(first_seen, origins, ["text"])
        .filter(F.col("source") != F.col("origin"))
        .groupBy("origin", F.col("source").alias("follower"))
        .agg(
            F.count("*").alias("texts"),
            F.avg(delay).alias("mean_delay_s"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def agenda_overlap(articles: DataFrame) -> DataFrame:
    """Compute the Jaccard and cosine similarity of entity profiles for each pair of sources that share an entity.

    This is a sparse matrix product over counts per source and entity, so its cost scales with the number of
    sources that mention an entity rather than the number of articles.
    """
    profiles = spool(
        entity_mentions(articles, "source").groupBy("entity", "source").count()
    )
    sizes = spool(
        profiles.groupBy("source").agg(
            F.count("*").alias("names"), F.sum(F.pow("count", 2)).alias("square")
        )
    )
    profiles_a, profiles_b = (
        profiles.toDF("entity", f"source_{side}", f"count_{side}") for side in "ab"
    )
    pairs = (
        skew_join(profiles_a, profiles_b, ["entity"])
        .filter(F.col("source_a") < F.col("source_b"))
        .groupBy("source_a", "source_b")
        .agg(
            F.count("*").alias("shared"),
            F.sum(F.col("count_a").cast("double") * F.col("count_b")).alias("dot"),
        )
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            sizes.toDF(f"source_{side}", f"names_{side}", f"square_{side}"),
            [f"source_{side}"],
        )
    return pairs.selectExpr(
        "source_a",
        "source_b",
        "shared",
        "shared / (names_a + names_b - shared) AS jaccard",
        "dot / sqrt(square_a * square_b) AS cosine",
    )


def ingestion_lag(articles: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute exact per-source percentiles of the lag in seconds from a URL's publication to its first ingestion.

    Dates without a time component are excluded. Percentiles are derived from a cumulative histogram of the lags.
    """
    first_seen = first_per_group(
        articles.filter(F.col("url") != ""), ["url", "source"], ARRIVAL_ORDER
    )
    histogram = (
        with_published_at(first_seen)
        .filter(F.col("date_form").isin(*FORMATS_WITH_TIME))
        .groupBy("source", seconds_between("published_at", "ingest_ts").alias("lag"))
        .count()
    )
    partitioned = range_partition_rows(histogram, ["source"], ["lag"])
    totals = partitioned.groupBy("source").agg(
        F.sum("count").alias("articles"),
        F.sum(
            F.when(
                F.col("lag").between(0, settings.run_seconds), F.col("count")
            ).otherwise(0)
        ).alias("within_run"),
    )
    cumulative = with_running_aggregates(
        partitioned, ["source"], ["lag"], {"shorter": (F.sum, F.col("count"))}
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * (
            F.zeroifnull("shorter") + F.col("count")
        ) >= percent * F.col("articles")
        return F.min(F.when(reaches_percentile, F.col("lag")))

    return (
        skew_join(cumulative, totals, ["source"])
        .groupBy("source", "articles", "within_run")
        .agg(percentile(50).alias("median_lag_s"), percentile(95).alias("p95_lag_s"))
    )
