"""Feed services: a live HTTP client and offline implementations that replay recorded responses or attempt logs."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NoReturn, Protocol
from urllib.error import HTTPError

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.operators.polls import (
    HTTP_ERROR,
    NO_ANSWER,
    NOT_JSON,
    USABLE,
    simulate_polls_with_json_retry,
)
from newsloom.operators.ranking import first_per_group
from newsloom.session import spool
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.http import Transport, format_error, http_request

FETCH_RESULT_COLUMNS = (
    "source",
    "request_url",
    "answered",
    "poll_id",
    "fetched_at",
    "payload",
    "attempts",
    "error",
)
# Services that validate response bodies also report the number of non-JSON bodies and the last attempt's outcome.
FETCH_OUTCOME_COLUMNS = (*FETCH_RESULT_COLUMNS, "bad_bodies", "outcome")


class FeedService(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one row of ``FETCH_RESULT_COLUMNS`` per poll of each ``(source, request_url)``, including failures."""


@dataclass(frozen=True)
class RecordedFeeds:
    """Returns the latest recorded response for each feed."""

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        # Find the latest poll on a narrow projection to avoid sorting the payloads.
        polls = self.responses.select("source", "fetched_at", "poll_id")
        latest_polls = first_per_group(
            polls, ["source"], [F.desc("fetched_at"), F.desc("poll_id")]
        )
        latest_responses = self.responses.join(
            spool(latest_polls.select("poll_id")), "poll_id", "left_semi"
        )
        answered = F.col("poll_id").isNotNull()
        status_cols = {
            "answered": answered,
            "attempts": F.lit(1),
            "error": F.when(~answered, "no_response"),
        }
        return (
            requests.join(latest_responses, "source", "left")
            .withColumns(status_cols)
            .select(*FETCH_RESULT_COLUMNS)
        )


@dataclass(frozen=True)
class LoggedFeeds:
    """Replays all logged polls of each feed using the retry policy of :class:`LiveFeeds`, without delays."""

    attempts: DataFrame
    responses: DataFrame
    settings: Settings = DEFAULTS

    def fetch(self, requests: DataFrame) -> DataFrame:
        polls = simulate_polls_with_json_retry(
            self.attempts, self.responses, self.settings
        )
        status_cols = {
            "answered": F.col("outcome") == USABLE,
            "error": F.nullif("outcome", F.lit(USABLE)),
        }
        return (
            skew_join(polls, requests, ["source"])
            .withColumns(status_cols)
            .select(*FETCH_OUTCOME_COLUMNS)
        )


@dataclass(frozen=True)
class LiveFeeds:
    """Fetches feeds from executor tasks, sending the API key in a header and retrying on any failure.

    A non-JSON body, such as a proxy error page, counts as a failure regardless of the HTTP status.
    """

    key: str = field(repr=False)
    settings: Settings = DEFAULTS
    transport: Transport = http_request
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, requests: DataFrame) -> DataFrame:
        def poll_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.join(
                    pd.DataFrame(
                        map(self._poll, batch["request_url"]), index=batch.index
                    )
                )

        num_partitions = requests.sparkSession.sparkContext.defaultParallelism
        polls = (
            requests.select("source", "request_url")
            .repartition(num_partitions, "source")
            .mapInPandas(
                poll_partition,
                "source string, request_url string, fetched_at timestamp, payload string, attempts int, error string, "
                "bad_bodies int, outcome string",
            )
        )
        answered = F.col("error").isNull()
        poll_id = F.shiftrightunsigned(F.xxhash64("source", "fetched_at"), 1)
        status_cols = {
            "answered": answered,
            "poll_id": F.when(answered, poll_id),
            "fetched_at": F.when(answered, F.col("fetched_at")),
        }
        return polls.withColumns(status_cols).select(*FETCH_OUTCOME_COLUMNS)

    def _poll(self, url: str) -> dict:
        outcomes = []
        while len(outcomes) < self.settings.fetch_attempts and USABLE not in outcomes:
            if outcomes:
                self.sleep(self.settings.fetch_pause_s)
            outcome, payload, error = self._attempt(url)
            outcomes.append(outcome)
        stats = {"bad_bodies": outcomes.count(NOT_JSON), "outcome": outcome}
        return {
            "fetched_at": datetime.now(UTC),
            "payload": payload,
            "attempts": len(outcomes),
            "error": error,
        } | stats

    def _attempt(self, url: str) -> tuple[str, str | None, str | None]:
        """Send one request and return ``(outcome, body, error)``, with either the body or the error set."""
        try:
            body = self.transport(
                url,
                {self.settings.feed_key_header: self.key},
                None,
                self.settings.fetch_timeout_s,
            )
        except Exception as exc:
            return (
                HTTP_ERROR if isinstance(exc, HTTPError) else NO_ANSWER,
                None,
                format_error(exc),
            )
        try:
            json.loads(body, parse_int=str, parse_constant=_reject_json_constant)
        except (TypeError, ValueError, RecursionError) as exc:
            return NOT_JSON, None, format_error(exc)
        return USABLE, body, None


def _reject_json_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")
