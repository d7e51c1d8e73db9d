"""Analyze stage: label articles from the processed topic with the model and publish them to the analyzed topic."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.inference import ModelLabeller, get_unresolved_rejects
from newsloom.operators.messages import (
    decode_to_latest_schema,
    of_topic,
    with_record_fields,
)
from newsloom.operators.replies import FAILURES, OK
from newsloom.operators.validation import (
    INVALID_RECORD,
    accepted,
    any_null,
    reject_where,
    rejected,
    validate,
)
from newsloom.plans.publish import publish_or_quarantine
from newsloom.records import ANALYZED_FIELDS, PROCESSED_FIELDS
from newsloom.session import cached, spool
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.message_log import MESSAGE_COLUMNS, MESSAGE_KEY, origin_columns
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store
from newsloom.sources.tables import new_batch_label
from newsloom.streaming.runner import run_stream

JOB = "analyze"

log = logging.getLogger(__name__)


def analyze(
    messages: DataFrame, registry: SchemaRegistry, labeller: ModelLabeller
) -> int:
    """Label the new messages in a stream and return the number of articles that were pending analysis.

    Output is written to the labeller's store. Invalid messages and messages without a valid model response are
    quarantined with their raw payload and rejection reason. Progress is checkpointed only after both outputs
    are written.
    """
    settings, total_pending = labeller.settings, 0

    def handle_batch(batch: DataFrame, label: str) -> None:
        nonlocal total_pending
        total_pending += _analyze_batch(batch, registry, labeller, label)

    progress = labeller.store.progress(JOB, settings.processed_topic)
    run_stream(
        of_topic(messages, settings.processed_topic), handle_batch, progress, settings
    )
    return total_pending


def retry_quarantined(registry: SchemaRegistry, labeller: ModelLabeller) -> int:
    """Retry inference for quarantined messages without a valid model response and return the number retried.

    Successful retries are published to the analyzed topic and picked up by the next load.
    """
    failed = rejects(labeller.store, labeller.settings).filter(
        F.col("reason").isin(*FAILURES)
    )
    messages = failed.select(*MESSAGE_COLUMNS, F.col("reason").alias("old_reason"))
    return _analyze_batch(
        spool(messages), registry, labeller, new_batch_label(), is_retry=True
    )


def rejects(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the quarantined messages, excluding those recovered by a retry."""
    published_keys = (
        store.log(settings.analyzed_topic).read().select(*origin_columns(MESSAGE_KEY))
    )
    return get_unresolved_rejects(store.quarantine(JOB), published_keys)


def _analyze_batch(
    messages: DataFrame,
    registry: SchemaRegistry,
    labeller: ModelLabeller,
    label: str,
    is_retry: bool = False,
) -> int:
    settings = labeller.settings
    version = registry.latest(settings.analyzed_topic)
    records = with_record_fields(
        decode_to_latest_schema(messages, registry, settings.processed_topic),
        PROCESSED_FIELDS,
    )
    with cached(
        reject_where(records, any_null(["content"]), INVALID_RECORD)
    ) as decoded:
        pending_count = accepted(decoded).count()
        log.info("%d articles await analysis", pending_count)
        labelled = labeller.with_labels(accepted(decoded), label)
        if is_retry:
            labelled = labelled.filter(F.col("outcome") != F.col("old_reason"))
        with_reason = labelled.withColumn("reason", F.nullif("outcome", F.lit(OK)))
        analyzed = validate(with_reason, version.record, ANALYZED_FIELDS)
        publish_or_quarantine(
            analyzed.unionByName(rejected(decoded), allowMissingColumns=True),
            version,
            labeller.store,
            JOB,
            label,
        )
    return pending_count
