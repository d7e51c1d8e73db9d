"""Process stage: clean records from the raw topic and publish them to the processed topic."""

from pyspark.sql import DataFrame

from newsloom.operators.cleaning import with_cleaned_fields
from newsloom.operators.messages import (
    decode_to_latest_schema,
    of_topic,
    with_record_fields,
)
from newsloom.operators.validation import (
    INVALID_RECORD,
    any_null,
    reject_where,
    validate,
)
from newsloom.plans.publish import publish_or_quarantine
from newsloom.records import PROCESSED_FIELDS, RAW_FIELDS
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.message_log import MESSAGE_KEY
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store
from newsloom.streaming.runner import run_stream

JOB = "process"


def process(
    messages: DataFrame,
    registry: SchemaRegistry,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Scan the full raw topic, then clean and publish messages that are not already published or quarantined."""
    _process_batch(messages, registry, store, settings)


def process_stream(
    messages: DataFrame,
    registry: SchemaRegistry,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Clean and publish a stream of raw messages, reading only those that arrived since the last run."""

    def handle_batch(batch: DataFrame, label: str) -> None:
        _process_batch(batch, registry, store, settings, label)

    run_stream(
        of_topic(messages, settings.raw_topic),
        handle_batch,
        store.progress(JOB, settings.raw_topic),
        settings,
    )


def processed_records(
    messages: DataFrame, registry: SchemaRegistry, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode, clean and validate raw messages, setting ``reason`` on rejected rows."""
    decoded = with_record_fields(
        decode_to_latest_schema(messages, registry, settings.raw_topic), RAW_FIELDS
    )
    # A raw schema may have nullable fields. Cleaning fills some nulls; records with any remaining are rejected.
    cleaned = reject_where(
        with_cleaned_fields(decoded), any_null(RAW_FIELDS), INVALID_RECORD
    )
    return validate(
        cleaned, registry.latest(settings.processed_topic).record, PROCESSED_FIELDS
    )


def _process_batch(
    messages: DataFrame,
    registry: SchemaRegistry,
    store: Store,
    settings: Settings,
    label: str | None = None,
) -> None:
    unpublished = store.log(settings.processed_topic).unseen(
        messages, MESSAGE_KEY, label
    )
    records = processed_records(
        store.quarantine(JOB).unseen(unpublished, MESSAGE_KEY, label),
        registry,
        settings,
    )
    publish_or_quarantine(
        records, registry.latest(settings.processed_topic), store, JOB, label
    )
