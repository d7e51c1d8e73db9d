"""Track each job's completed polls so that a growing archive can be processed incrementally."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.session import spool
from newsloom.sources.store import Store

# The key includes the item limit because a poll completed under a different limit may have unprocessed items.
_POLL_KEY = ("poll_id", "item_limit")


@dataclass(frozen=True)
class PendingPolls:
    """Pending responses and their materialized ``poll_id`` values. ``ids`` is None if the input was not filtered."""

    responses: DataFrame
    ids: DataFrame | None


@contextmanager
def unfinished_polls(
    responses: DataFrame,
    store: Store,
    job: str,
    item_limit: int,
    label: str | None = None,
) -> Iterator[PendingPolls]:
    """Yield the job's pending responses and mark them as completed if the ``with`` block succeeds.

    Pending polls are identified from metadata columns alone, so completed payloads are never parsed or shuffled.
    Row groups older than the earliest pending poll are skipped. Late-arriving responses are never dropped.
    """
    completed_table = store.table(f"finished_polls.{job}")
    polls = responses.select(
        "poll_id", "fetched_at", F.lit(item_limit).alias("item_limit")
    )
    pending = completed_table.unseen(polls, _POLL_KEY, label)
    if pending is polls:
        yield PendingPolls(responses, None)
    else:
        pending = spool(pending)
        yield PendingPolls(
            filter_responses_by_polls(responses, pending), pending.select("poll_id")
        )
    completed_table.append(pending.select(*_POLL_KEY), label)


def filter_responses_by_polls(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the responses matching ``polls``, a materialized table of ``(poll_id, fetched_at)``."""
    min_fetched_micros = F.lit(
        polls.agg(F.unix_micros(F.min("fetched_at"))).first()[0]
    ).cast("long")
    candidates = responses.filter(
        (F.col("fetched_at") >= F.timestamp_micros(min_fetched_micros))
        | F.col("fetched_at").isNull()
    )
    return candidates.join(polls.select("poll_id"), "poll_id", "left_semi")
