"""Ingest stage: publish items from stored feed responses to the raw topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.feeds import (
    ITEM_KEY,
    validate_items,
    validate_responses_strictly,
)
from newsloom.operators.messages import encode
from newsloom.operators.validation import (
    RejectedRowsError,
    accepted,
    rejected,
    validate,
)
from newsloom.plans.polls import unfinished_polls
from newsloom.records import RAW_FIELDS
from newsloom.session import cached, spool
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store

JOB = "ingest"
SCREENING_JOB = "feed_screening"
STRICT_ARTICLES_TABLE = "strict_articles"
REJECT_COLUMNS = (*ITEM_KEY, "source", "fetched_at", "reason", "original")


def ingest(
    responses: DataFrame,
    registry: SchemaRegistry,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Validate the first ``item_limit`` items of each response, publishing valid ones and quarantining invalid ones.

    Items are deduplicated per poll: an article returned by several polls is published once for each.
    """
    version = registry.latest(settings.raw_topic)
    topic_log = store.log(settings.raw_topic)
    quarantine = store.quarantine(JOB)
    with unfinished_polls(
        responses, store, f"{JOB}.{settings.raw_topic}", settings.item_limit
    ) as pending:
        items = validate(
            validate_items(pending.responses, settings.item_limit),
            version.record,
            RAW_FIELDS,
        )
        for sink in (topic_log, quarantine):
            items = sink.unseen(items, ITEM_KEY, within=pending.ids)
        with cached(items):
            topic_log.append(
                accepted(items).withColumn("msg_value", encode(version)), ITEM_KEY
            )
            quarantine.append(rejected(items).select(*REJECT_COLUMNS))


def quarantine_bad_items(responses: DataFrame, store: Store) -> DataFrame:
    """Quarantine all invalid responses and items, ignoring the item limit, and return the quarantine's contents."""
    quarantine = store.quarantine(SCREENING_JOB)
    quarantine.append(
        quarantine.unseen(
            rejected(validate_items(responses)).select(*REJECT_COLUMNS), ITEM_KEY
        )
    )
    return quarantine.read()


def ingest_strictly(
    responses: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    fail_on_reject: bool = False,
) -> DataFrame:
    """Store articles only from responses with no invalid items and return each response's validation outcome.

    With ``fail_on_reject``, any rejected response raises ``RejectedRowsError`` before articles are written.
    """
    table = store.table(STRICT_ARTICLES_TABLE)
    with cached(validate_items(responses)) as items:
        outcomes = spool(
            validate_responses_strictly(responses, items, settings.item_limit)
        )
        if fail_on_reject and (failure := rejected(outcomes).first()):
            raise RejectedRowsError(
                f"poll {failure.poll_id} failed at item {failure.failed_pos}: {failure.reason}"
            )
        articles = (
            items.filter(F.col("item_pos") < settings.item_limit)
            .join(accepted(outcomes).select("poll_id"), "poll_id", "left_semi")
            .select(*ITEM_KEY, "fetched_at", *RAW_FIELDS)
        )
        table.append(table.unseen(articles, ITEM_KEY))
    return outcomes
