"""Queries that replay a directory's tables through each streaming job, with restarts, and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.feeds import ITEM_KEY
from newsloom.operators.messages import of_topic
from newsloom.plans import process
from newsloom.plans.end_to_end import NewsFlow
from newsloom.records import ANALYZED_FIELDS
from newsloom.settings import DEFAULTS
from newsloom.sources.inputs import Inputs
from newsloom.sources.message_log import MESSAGE_KEY, POSITION, origin_columns
from newsloom.sources.store import Store
from newsloom.streaming.answers import AnswerMatches
from newsloom.streaming.articles import LatestVersions, NewUrls
from newsloom.streaming.counts import PlaceWindows, TopicWindows
from newsloom.streaming.late_messages import LateMessages
from newsloom.streaming.outages import FeedOutages
from newsloom.streaming.replay import (
    assign_deliveries_by_hash,
    assign_deliveries_by_offset,
    replay,
    derive_stream_settings,
)
from newsloom.streaming.sessions import EntitySpells


def news_end_to_end_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded responses through all four stages and return the new warehouse table."""
    inputs = Inputs(spark, data_dir)
    flow = NewsFlow.recorded(inputs, Store.scratch(spark))
    replay(
        flow.run_stream,
        assign_deliveries_by_hash(
            inputs.read("feed_responses", spread=True), "poll_id"
        ),
    )
    fetched_at = F.col("ingest_ts").alias("fetched_at")
    return flow.warehouse.read().select(
        *ITEM_KEY, fetched_at, *ANALYZED_FIELDS, "in_taxonomy"
    )


def stream_process_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw messages incrementally and return each outcome: a processed message or a quarantine reason."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    registry = inputs.registry()
    raw = of_topic(inputs.read("topic_messages"), DEFAULTS.raw_topic)
    replay(
        lambda messages: process.process_stream(messages, registry, store),
        assign_deliveries_by_hash(raw, *POSITION),
    )
    outcome = (
        F.lit("processed").alias("outcome"),
        F.hex("msg_value").alias("value_hex"),
    )
    published = (
        store.log(DEFAULTS.processed_topic)
        .read()
        .select(*origin_columns(POSITION), *outcome)
    )
    quarantined = (
        store.quarantine(process.JOB)
        .read()
        .select(*POSITION, F.col("reason").alias("outcome"))
    )
    return published.unionByName(quarantined, allowMissingColumns=True)


def stream_new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first landed article to arrive for each URL."""
    articles = assign_deliveries_by_hash(
        Inputs(spark, data_dir).read("raw_articles"), "article_id"
    )
    job = NewUrls(Store.scratch(spark), derive_stream_settings(articles))
    replay(job.run, articles)
    return job.table.read().select("url", "solo_id", "article_id", "ingest_ts")


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned version of each landed URL, with its first-seen time and occurrence count."""
    job = LatestVersions(Store.scratch(spark))
    replay(
        job.run,
        assign_deliveries_by_hash(
            Inputs(spark, data_dir).read("raw_articles"), "article_id"
        ),
    )
    job.table.compact()
    return job.table.read()


def stream_topic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article, word and source counts per 30-minute window and topic."""
    inputs = Inputs(spark, data_dir)
    articles = _warehouse_replay_input(inputs, "topic", "source", "word_count")
    job = TopicWindows(
        inputs.read("topic_labels"),
        Store.scratch(spark),
        derive_stream_settings(articles),
    )
    replay(job.run, articles)
    return job.read()


def stream_place_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places mentioned by at least three articles in a six-hour sliding window."""
    articles = _warehouse_replay_input(Inputs(spark, data_dir), "geolocations")
    job = PlaceWindows(Store.scratch(spark), derive_stream_settings(articles))
    replay(job.run, articles)
    return job.read()


def stream_entity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's coverage sessions."""
    job = EntitySpells(Store.scratch(spark))
    replay(job.run, _warehouse_replay_input(Inputs(spark, data_dir), "entities"))
    job.table.compact()
    return job.table.read()


def stream_join_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that answered each landed article within 30 minutes, or nulls if none did."""
    inputs = Inputs(spark, data_dir)
    job = AnswerMatches(Store.scratch(spark))
    articles = inputs.read("raw_articles").select(
        "article_id", "ingest_ts", "url", "content"
    )
    replay(
        job.run,
        assign_deliveries_by_hash(articles, "article_id"),
        assign_deliveries_by_hash(inputs.read("model_responses"), "call_id"),
    )
    job.table.compact()
    return job.table.read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's outages (at least four consecutive failed attempts) and their recovery times."""
    job = FeedOutages(Store.scratch(spark))
    replay(
        job.run,
        assign_deliveries_by_hash(
            Inputs(spark, data_dir).read("fetch_attempts"), "poll_id", "attempt_no"
        ),
    )
    return job.read()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages more than 30 minutes behind the maximum preceding timestamp in their partition."""
    job = LateMessages(Store.scratch(spark))
    replay(
        job.run,
        assign_deliveries_by_offset(
            Inputs(spark, data_dir)
            .read("topic_messages")
            .select(*MESSAGE_KEY, "msg_ts")
        ),
    )
    return job.table.read()


def _warehouse_replay_input(inputs: Inputs, *columns: str) -> DataFrame:
    return assign_deliveries_by_hash(
        inputs.read("warehouse_articles").select("article_id", "ingest_ts", *columns),
        "article_id",
    )
