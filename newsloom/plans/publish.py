"""Jobs that write to topics: publishing tables, forwarding messages, and migrating messages to the latest schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.messages import (
    DEAD_LETTER_COLUMNS,
    validate_messages,
    dead_letters,
    encode,
    migrate,
    clear_valid_payloads,
)
from newsloom.operators.validation import accepted, rejected, validate
from newsloom.records import ANALYZED_FIELDS, RAW_FIELDS
from newsloom.session import cached
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.message_log import MESSAGE_COLUMNS, MESSAGE_KEY
from newsloom.sources.registry import SchemaRegistry, SchemaVersion
from newsloom.sources.store import Store

ARTICLE_KEY = ("article_id",)
DEAD_LETTERS_JOB = "dead_letters"
MIGRATE_JOB = "migrate"
MIGRATED_TABLE = "migrated_messages"


def publish_raw(
    articles: DataFrame,
    registry: SchemaRegistry,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Publish landed articles to the raw topic unchanged. Articles with a null field are quarantined."""
    _publish(articles, RAW_FIELDS, registry.latest(settings.raw_topic), store)


def replay_warehouse(
    articles: DataFrame,
    registry: SchemaRegistry,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Publish warehouse articles to the analyzed topic so that a new consumer can be backfilled.

    Rows that predate the ``entities`` column get an empty list. Rows with a null entity name are quarantined.
    """
    with_entities = articles.withColumn("entities", F.coalesce("entities", F.array()))
    _publish(
        with_entities, ANALYZED_FIELDS, registry.latest(settings.analyzed_topic), store
    )


def _publish(
    articles: DataFrame, fields: Sequence[str], version: SchemaVersion, store: Store
) -> None:
    topic_log = store.log(version.topic)
    quarantine = store.quarantine(f"publish_{version.topic}")
    validated = validate(articles, version.record, fields)
    topic_log.append(
        topic_log.unseen(accepted(validated), ARTICLE_KEY).withColumn(
            "msg_value", encode(version)
        ),
        ARTICLE_KEY,
    )
    quarantine.append(quarantine.unseen(rejected(validated), ARTICLE_KEY))


def publish_or_quarantine(
    records: DataFrame,
    version: SchemaVersion,
    store: Store,
    job: str,
    label: str | None = None,
) -> None:
    """Publish valid records to the schema version's topic and quarantine the rest with their raw payloads."""
    encoded = clear_valid_payloads(records).select(
        *DEAD_LETTER_COLUMNS, encode(version).alias("encoded")
    )
    with cached(encoded) as outgoing:
        valid_messages = accepted(outgoing).withColumn("msg_value", F.col("encoded"))
        store.log(version.topic).append(valid_messages, MESSAGE_KEY, label)
        store.quarantine(job).append(dead_letters(outgoing), label)


def collect_dead_letters(
    messages: DataFrame, registry: SchemaRegistry, store: Store
) -> DataFrame:
    """Validate messages from all topics, append new invalid ones to the dead-letter table, and return its contents."""
    quarantine = store.quarantine(DEAD_LETTERS_JOB)
    quarantine.append(
        quarantine.unseen(
            dead_letters(validate_messages(messages, registry)), MESSAGE_KEY
        )
    )
    return quarantine.read()


def migrate_topics(
    messages: DataFrame, registry: SchemaRegistry, store: Store
) -> DataFrame:
    """Write and return a log of messages migrated to their topic's latest schema, preserving partition and offset."""
    table = store.table(MIGRATED_TABLE)
    quarantine = store.quarantine(MIGRATE_JOB)
    migrated = migrate(
        quarantine.unseen(table.unseen(messages, MESSAGE_KEY), MESSAGE_KEY), registry
    )
    with cached(
        migrated.withColumn("msg_value", F.coalesce("new_value", "msg_value")).drop(
            "new_value"
        )
    ) as outgoing:
        table.append(
            accepted(outgoing).selectExpr(
                *MESSAGE_COLUMNS, "schema_id AS old_schema_id", "new_schema_id"
            )
        )
        quarantine.append(dead_letters(outgoing))
    return table.read()
