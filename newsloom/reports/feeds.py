"""Reports on feed health and on items that polling misses or duplicates."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions import strict_json
from newsloom.functions.times import utc_date
from newsloom.operators.cleaning import clean_field
from newsloom.operators.feeds import FIELD_KEYS, normalize_items, unwrap_items
from newsloom.operators.polls import THROTTLED_STATUS, attempt_succeeded
from newsloom.operators.running import range_partition_rows, with_running_aggregates
from newsloom.session import checkpoint
from newsloom.settings import DEFAULTS, Settings

_POLL_ORDER = ("fetched_at", "poll_id")


def daily_health(attempts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Summarize polls, failures and throttling per source and day, zero-filling manifest feeds with no polls.

    A poll and all its attempts are attributed to the source and day of the first attempt.
    """
    first_attempt = F.struct(
        "attempt_no", "source", utc_date("started_at").alias("day")
    )
    counts = {
        "polls": F.lit(1),
        "attempts": F.count("*"),
        "failed_polls": (~F.bool_or(attempt_succeeded())).cast("int"),
        "throttled": F.count_if(F.col("http_status") == THROTTLED_STATUS),
        "no_status": F.count_if(F.col("http_status").isNull()),
    }
    poll_measures = counts | {
        "elapsed_ms": F.sum("elapsed_ms"),
        "timed": F.count("elapsed_ms"),
    }
    daily_stats = checkpoint(
        attempts.distinct()
        .groupBy("poll_id")
        .agg(
            F.min(first_attempt).alias("first"),
            *(expr.alias(name) for name, expr in poll_measures.items())
        )
        .groupBy("first.source", "first.day")
        .agg(*(F.sum(name).alias(name) for name in poll_measures))
    )
    days = daily_stats.agg(F.collect_set("day")).scalar()
    expected = manifest.select("source", days.alias("days")).select(
        "source", F.explode("days").alias("day"), F.lit(True).alias("listed")
    )
    return (
        daily_stats.join(expected, ["source", "day"], "full")
        .fillna(dict.fromkeys(counts, 0) | {"listed": False})
        .select(
            "source",
            "day",
            "listed",
            *counts,
            F.try_divide("elapsed_ms", "timed").alias("mean_ms")
        )
    )


def urls_lost_to_item_limit(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each source's URLs that were never ingested because they only appeared beyond the item limit."""
    return (
        _item_urls(responses, item_limit=None)
        .groupBy("source", "url")
        .agg(
            F.min("item_pos").alias("best_pos"),
            F.count_distinct("poll_id").alias("polls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .filter(F.col("best_pos") >= settings.item_limit)
    )


def poll_novelty(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the distinct ingestible URLs and new URLs in each response, and include the source's previous poll ID."""
    poll_urls = checkpoint(
        _item_urls(responses, settings.item_limit).drop("item_pos").distinct()
    )
    first_seen = poll_urls.groupBy("source", "url").agg(
        F.min_by("poll_id", F.struct(*_POLL_ORDER)).alias("poll_id")
    )
    counts = (
        poll_urls.select("poll_id", F.lit(False).alias("is_debut"))
        .unionByName(first_seen.select("poll_id", F.lit(True).alias("is_debut")))
        .groupBy("poll_id")
        .agg(
            F.count_if(~F.col("is_debut")).cast("int").alias("urls"),
            F.count_if("is_debut").cast("int").alias("new_urls"),
        )
    )
    polls = range_partition_rows(
        responses.select("source", *_POLL_ORDER), ["source"], _POLL_ORDER
    )
    return (
        with_running_aggregates(
            polls,
            ["source"],
            _POLL_ORDER,
            {"previous": (F.max, F.struct(*_POLL_ORDER))},
        )
        .select(
            "poll_id", "source", F.col("previous.poll_id").alias("previous_poll_id")
        )
        .join(counts, "poll_id", "left")
        .fillna({"urls": 0, "new_urls": 0})
    )


def key_drift(responses: DataFrame) -> DataFrame:
    """Report each source's item keys and JSON types, when they were seen, and whether normalization maps them."""
    last_entry_per_key = "filter(entries, (entry, index) -> array_position(entries.key, entry.key) > index)"
    return (
        unwrap_items(responses)
        .select("source", "fetched_at", F.inline(F.expr(last_entry_per_key)))
        .groupBy("source", "key", F.expr(strict_json.kind("value")).alias("value_type"))
        .agg(
            F.count("*").alias("item_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("key", F.expr(strict_json.text("key")))
        .withColumnRenamed("key", "item_key")
        .withColumn("mapped", F.col("item_key").isin(*chain(*FIELD_KEYS.values())))
    )


def _item_urls(responses: DataFrame, item_limit: int | None) -> DataFrame:
    items = normalize_items(responses, item_limit)
    return items.select(
        "source", *_POLL_ORDER, "item_pos", clean_field("url").alias("url")
    ).filter(F.col("url") != "")
