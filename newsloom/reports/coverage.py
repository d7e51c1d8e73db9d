"""Coverage reports for loaded articles by day, source, topic, place and entity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.text import distinct_names
from newsloom.functions.times import utc_date
from newsloom.operators.cleaning import with_empty_url_key
from newsloom.operators.joins import skew_join
from newsloom.operators.names import entity_mentions, count_entity_pairs, place_mentions
from newsloom.operators.ranking import (
    first_per_group,
    latest_article_per_group,
    top_per_group,
)
from newsloom.operators.taxonomy import filter_in_taxonomy, with_topic_or_other
from newsloom.session import checkpoint, spool

BASELINE_DAYS = 7


def rollup_by_day(articles: DataFrame) -> DataFrame:
    """Count articles, distinct URLs and words by day, source and topic (``depth`` 3), with subtotals to depth 0."""
    dimensions = ["day", "source", "topic"]
    measures = (
        F.count("*").alias("articles"),
        F.count_distinct(F.nullif("url", F.lit(""))).alias("urls"),
        F.coalesce(F.sum("word_count"), F.lit(0)).alias("words"),
    )
    subtotals = (
        articles.withColumn("day", utc_date("ingest_ts"))
        .rollup(*dimensions)
        .agg((len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"), *measures)
    )
    # rollup() omits the grand total for empty input, so union in a row of zeros.
    zero_total = articles.limit(0).agg(F.lit(0).alias("depth"), *measures)
    totals = subtotals.unionByName(zero_total, allowMissingColumns=True)
    return totals.groupBy("depth", *dimensions).agg(
        *(F.sum(name).alias(name) for name in ("articles", "urls", "words"))
    )


def topic_mix(articles: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Compute topic shares per source and their ``lift`` over all sources, using the latest article per URL."""
    latest_articles = latest_article_per_group(
        with_empty_url_key(articles), ["url", "solo_id"]
    )
    counts = checkpoint(
        with_topic_or_other(latest_articles, topic_labels)
        .groupBy("source", "topic")
        .agg(F.count("*").alias("articles"))
    )
    total_articles = counts.agg(F.sum("articles")).scalar()
    topic_totals = counts.groupBy("topic").agg(
        F.sum("articles").alias("topic_articles")
    )
    return (
        counts.withColumn(
            "topic_share",
            F.col("articles") / F.sum("articles").over(Window.partitionBy("source")),
        )
        .transform(skew_join, topic_totals, ["topic"])
        .withColumn(
            "lift", F.col("topic_share") / (F.col("topic_articles") / total_articles)
        )
        .select("source", "topic", "articles", "topic_share", "lift")
    )


def top_entities(
    articles: DataFrame, topic_labels: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most mentioned entities per topic label, with their source count and first reporting source."""
    mentions = entity_mentions(
        filter_in_taxonomy(articles, topic_labels),
        "topic",
        "source",
        "ingest_ts",
        "article_id",
    )
    entity_counts = mentions.groupBy("topic", "entity").agg(
        F.count("*").alias("articles")
    )
    top = spool(
        top_per_group(entity_counts, ["topic"], [F.desc("articles"), "entity"], top_n)
    )
    return (
        skew_join(mentions, top, ["topic", "entity"])
        .groupBy("topic", "rank_no", "entity", "articles")
        .agg(
            F.count_distinct("source").alias("sources"),
            F.min_by("source", F.struct("ingest_ts", "article_id")).alias(
                "first_source"
            ),
            F.min("ingest_ts").alias("first_seen"),
        )
    )


def top_places(articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most mentioned places per day, with their previous-day count and top co-occurring entity."""
    keys = ["day", "place"]
    mentions = place_mentions(articles, utc_date("ingest_ts").alias("day"), "entities")
    daily = checkpoint(mentions.groupBy(*keys).agg(F.count("*").alias("articles")))
    top = spool(top_per_group(daily, ["day"], [F.desc("articles"), "place"], top_n))
    prev_day = daily.select(
        F.date_add("day", 1).alias("day"),
        "place",
        F.col("articles").alias("previous_articles"),
    )
    entity_counts = (
        entity_mentions(skew_join(mentions, top, keys, "left_semi"), *keys)
        .groupBy(*keys, "entity")
        .count()
    )
    top_entity = first_per_group(entity_counts, keys, [F.desc("count"), "entity"])
    return (
        top.join(prev_day, keys, "left")
        .join(top_entity, keys, "left")
        .fillna({"previous_articles": 0})
        .select(
            "day",
            "rank_no",
            "place",
            "articles",
            "previous_articles",
            F.col("entity").alias("top_entity"),
        )
    )


def cooccurrence(articles: DataFrame, min_support: int = 3) -> DataFrame:
    """Return entity pairs that co-occur in at least ``min_support`` articles, with their ``lift``.

    Entities in fewer than ``min_support`` articles cannot form such a pair, so they are pruned before pairing.
    """
    mentions = entity_mentions(articles, "article_id")
    frequent = spool(
        mentions.groupBy("entity").count().filter(F.col("count") >= min_support)
    )
    pairs = count_entity_pairs(
        skew_join(mentions, frequent, ["entity"], "left_semi")
    ).filter(F.col("together") >= min_support)
    for side in "ab":
        pairs = skew_join(
            pairs,
            frequent.toDF(f"entity_{side}", f"articles_{side}"),
            [f"entity_{side}"],
        )
    num_with_entities = articles.agg(
        F.count_if(F.size(distinct_names("entities")) > 0).cast("double")
    ).scalar()
    lift = (
        F.col("together")
        * num_with_entities
        / (F.col("articles_a").cast("double") * F.col("articles_b"))
    )
    return pairs.select(
        "entity_a",
        "entity_b",
        "together",
        "articles_a",
        "articles_b",
        lift.alias("lift"),
    )


def trending_entities(
    articles: DataFrame, min_articles: int = 5, min_score: int = 3
) -> DataFrame:
    """Find days when an entity's article count spikes above its daily mean for the preceding week.

    The first week of data is excluded because its baseline is incomplete.
    """
    baseline_window = (
        Window.partitionBy("entity")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    first_day = articles.agg(utc_date(F.min("ingest_ts"))).scalar()
    day_count = F.col("articles")
    trailing_count = F.col("earlier")
    baseline = trailing_count / BASELINE_DAYS
    return (
        entity_mentions(articles, utc_date("ingest_ts").alias("day"))
        .groupBy("entity", "day")
        .agg(F.count("*").alias("articles"))
        .withColumn(
            "earlier", F.coalesce(F.sum("articles").over(baseline_window), F.lit(0))
        )
        .filter(day_count >= min_articles)
        .filter(
            BASELINE_DAYS * day_count >= min_score * (trailing_count + BASELINE_DAYS)
        )
        .filter(F.datediff("day", first_day) >= BASELINE_DAYS)
        .select(
            "entity",
            "day",
            "articles",
            baseline.alias("baseline"),
            (day_count / (baseline + 1)).alias("score"),
        )
    )
