"""Fetch stage: request each feed in the manifest and persist the raw results before parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.sources.feed_service import FeedService
from newsloom.sources.store import Store
from newsloom.sources.tables import batch_number

FETCH_RESULTS_TABLE = "feed_answers"
RESPONSES_TABLE = "feed_responses"


def fetch_feeds(manifest: DataFrame, service: FeedService, store: Store) -> DataFrame:
    """Poll every feed once and return the stored fetch results, including failures.

    Polls that received a response are also appended to the store's ``feed_responses`` table for ingestion.
    """
    requests = manifest.select(
        "source", F.concat("base_url", "endpoint").alias("request_url")
    )
    results_table = store.table(FETCH_RESULTS_TABLE)
    # Recover the previous poll in case it was interrupted between its two writes.
    _append_last_poll_responses(store)
    results_table.append(service.fetch(requests))
    _append_last_poll_responses(store)
    return results_table.read(results_table.batches(last=1))


def _append_last_poll_responses(store: Store) -> None:
    results_table = store.table(FETCH_RESULTS_TABLE)
    for batch in results_table.batches(last=1):
        responses = (
            results_table.read([batch])
            .filter("answered")
            .select("poll_id", "source", "fetched_at", "payload")
        )
        store.table(RESPONSES_TABLE).append(responses, f"poll-{batch_number(batch)}")
