"""Entry points that run each report against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.cleaning import clean
from newsloom.operators.dictionary import build_gazetteer, build_topic_vocabulary
from newsloom.reports import coverage, feeds, model, outlets, quality, topics
from newsloom.reports.reconcile import reconcile
from newsloom.reports.search import search
from newsloom.sources.inputs import Inputs


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily polls, failures and throttling per feed, including inactive feeds."""
    inputs = Inputs(spark, data_dir)
    return feeds.daily_health(
        inputs.read("fetch_attempts"), inputs.read("feed_manifest")
    )


def feed_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that only appeared after the first 30 items of a feed response."""
    return feeds.urls_lost_to_item_limit(
        Inputs(spark, data_dir).read("feed_responses", spread=True)
    )


def feed_poll_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs in each poll that the feed had not returned before."""
    return feeds.poll_novelty(
        Inputs(spark, data_dir).read("feed_responses", spread=True)
    )


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per feed: when each item key and value type was first and last seen."""
    return feeds.key_drift(Inputs(spark, data_dir).read("feed_responses", spread=True))


def message_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions written to each topic per day."""
    inputs = Inputs(spark, data_dir)
    return topics.schema_usage(
        inputs.read("topic_messages"), inputs.read("schema_versions")
    )


def audit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per consumer group and partition."""
    inputs = Inputs(spark, data_dir)
    return topics.backlog(
        inputs.read("topic_messages"), inputs.read("consumer_offsets")
    )


def audit_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts, offset range, offset gaps and duplicate values per topic partition."""
    return topics.delivery(Inputs(spark, data_dir).read("topic_messages"))


def audit_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile analyzed messages with the warehouse: exact match, different labels, different version or missing."""
    inputs = Inputs(spark, data_dir)
    return reconcile(
        inputs.read("topic_messages"),
        inputs.registry(),
        inputs.read("warehouse_articles", spread=True),
    )


def clean_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what cleaning drops, fills, trims and leaves empty, per source and field."""
    return quality.cleaning_impact(Inputs(spark, data_dir).read("raw_articles"))


def warehouse_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse articles that fail data quality checks, per source."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_warehouse(
        inputs.read("warehouse_articles"), inputs.read("topic_labels")
    )


def names_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places and entities returned by the model that do not appear in its input text."""
    return quality.ungrounded_names(
        Inputs(spark, data_dir).read("warehouse_articles", spread=True)
    )


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored spelling of a place or entity to its most frequent variant."""
    return quality.spelling_variants(Inputs(spark, data_dir).read("warehouse_articles"))


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily calls, tokens, failures and peak call rate per model."""
    return model.daily_usage(Inputs(spark, data_dir).read("model_responses"))


def model_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label consistency for texts that the model labelled more than once."""
    return model.label_consistency(
        Inputs(spark, data_dir).read("model_responses", spread=True)
    )


def model_truncation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the text and known names truncated from each raw article that exceeds the model's input limit."""
    inputs = Inputs(spark, data_dir)
    return model.truncation_losses(
        clean(inputs.read("raw_articles")), build_gazetteer(inputs.read("name_terms"))
    )


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage by day, source and topic, with subtotals and a grand total."""
    return coverage.rollup_by_day(Inputs(spark, data_dir).read("warehouse_articles"))


def source_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's topic distribution with the overall distribution."""
    inputs = Inputs(spark, data_dir)
    return coverage.topic_mix(
        inputs.read("warehouse_articles"), inputs.read("topic_labels")
    )


def top_entities_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most covered entities per topic, with the source that reported each first."""
    inputs = Inputs(spark, data_dir)
    return coverage.top_entities(
        inputs.read("warehouse_articles"), inputs.read("topic_labels")
    )


def top_places_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned places per day, with the previous day's count and most associated entity."""
    return coverage.top_places(Inputs(spark, data_dir).read("warehouse_articles"))


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that co-occur in at least three articles and score their association relative to chance."""
    return coverage.cooccurrence(Inputs(spark, data_dir).read("warehouse_articles"))


def entity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an entity's coverage spiked relative to the previous week."""
    return coverage.trending_entities(
        Inputs(spark, data_dir).read("warehouse_articles")
    )


def syndicated_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources republish another source's content, and with what lag."""
    return outlets.syndication(Inputs(spark, data_dir).read("warehouse_articles"))


def source_agenda_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the similarity of entity coverage for each pair of sources."""
    return outlets.agenda_overlap(Inputs(spark, data_dir).read("warehouse_articles"))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between publication and ingestion per source."""
    return outlets.ingestion_lag(Inputs(spark, data_dir).read("warehouse_articles"))


def backend_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between dictionary topics and stored model topics, per topic pair."""
    inputs = Inputs(spark, data_dir)
    labels = inputs.read("topic_labels")
    vocabulary = build_topic_vocabulary(inputs.read("topic_terms"), labels)
    return model.topic_agreement(
        inputs.read("warehouse_articles", spread=True), labels, vocabulary
    )


def article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 warehouse articles that best match each topic's terms."""
    inputs = Inputs(spark, data_dir)
    query_terms = build_topic_vocabulary(
        inputs.read("topic_terms"), inputs.read("topic_labels")
    )
    return search(
        inputs.read("warehouse_articles", spread=True), query_terms, "topic_id"
    )
