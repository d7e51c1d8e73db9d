"""Validate stored topics against the taxonomy. The model is prompted for a known label but may return anything."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.records import OTHER_TOPIC
from newsloom.session import collect_bounded

MAX_TOPICS = 1000


def with_in_taxonomy(df: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Add ``in_taxonomy``: whether ``topic`` exactly matches a label. Null if the topic is null.

    The labels are inlined in the query plan. A join would have a few hot keys, which a stateful stream cannot split.
    """
    in_taxonomy = F.col("topic").isin(topic_names(topic_labels))
    return df.withColumn("in_taxonomy", F.when(F.col("topic").isNotNull(), in_taxonomy))


def with_topic_or_other(df: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Replace each ``topic`` outside the taxonomy with ``other``."""
    topic = F.when(F.col("in_taxonomy"), F.col("topic")).otherwise(OTHER_TOPIC)
    return (
        with_in_taxonomy(df, topic_labels)
        .withColumn("topic", topic)
        .drop("in_taxonomy")
    )


def filter_in_taxonomy(df: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Return the rows whose ``topic`` is in the taxonomy."""
    return skew_join(df, topic_labels.select("topic"), ["topic"], "left_semi")


def topic_names(topic_labels: DataFrame) -> list[str]:
    """Collect the topic labels in ``topic_id`` order, for use in a prompt."""
    labels = collect_bounded(
        topic_labels.select("topic_id", "topic"), MAX_TOPICS, "topic labels"
    )
    return [label.topic for label in sorted(labels)]
