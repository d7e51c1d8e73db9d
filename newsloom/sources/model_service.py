"""Model clients: a rate-limited live client and an offline client that replays recorded responses."""

import json
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.operators.ranking import first_per_group
from newsloom.session import spool
from newsloom.settings import DEFAULTS
from newsloom.sources.http import Transport, format_error, http_request, is_transient

REPLY_COLUMNS = ("prompt_sha256", "call_id", "response", "error")
REPLY_SCHEMA = "prompt_sha256 string, call_id bigint, response string, error string"


class ModelClient(Protocol):
    def answer(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Produce one row of ``REPLY_COLUMNS`` for each distinct ``(prompt_sha256, request_json)``.

        Results may be yielded in several chunks. Each is persisted before the next is requested, so an
        interrupted job loses at most one chunk of paid calls.
        """


@dataclass(frozen=True)
class RecordedModel:
    """Returns the latest response in the call log for each prompt, without rate limiting."""

    calls: DataFrame

    def answer(self, requests: DataFrame) -> Iterator[DataFrame]:
        successful_calls = self.calls.where(F.col("response").isNotNull()).select(
            "prompt_sha256", "call_id", "response"
        )
        hashes = spool(requests.select("prompt_sha256"))
        matches = skew_join(successful_calls, hashes, ["prompt_sha256"], "left_semi")
        latest = hashes.join(
            first_per_group(matches, ["prompt_sha256"], [F.desc("call_id")]),
            "prompt_sha256",
            "left",
        )
        yield latest.withColumn(
            "error", F.when(F.col("response").isNull(), "no_reply")
        ).select(*REPLY_COLUMNS)


@dataclass(frozen=True)
class LiveModel:
    """Calls ``complete(request_json) -> response text`` from executor tasks.

    ``seconds_per_call`` sets the job-wide rate limit. Calls run in ``lanes`` parallel tasks, each with its own
    wall-clock time slot, so no other coordination is needed. Transient failures are retried in the task's next
    slot, up to ``attempts`` calls in total. A call that still fails produces an ``error`` row.
    """

    complete: Callable[[str], str]
    seconds_per_call: float = DEFAULTS.seconds_per_call
    lanes: int = DEFAULTS.model_lanes
    attempts: int = DEFAULTS.model_attempts
    calls_per_lane_and_portion: int = 200

    def answer(self, requests: DataFrame) -> Iterator[DataFrame]:
        # Sort by hash so that each chunk's range filter can skip the row groups of other chunks.
        pending = spool(
            requests.select("prompt_sha256", "request_json").sortWithinPartitions(
                "prompt_sha256"
            )
        )
        num_chunks = math.ceil(
            pending.count() / (self.lanes * self.calls_per_lane_and_portion)
        )
        for index in range(num_chunks):
            chunk = pending.where(_in_hash_range(index, num_chunks)).repartition(
                self.lanes
            )
            responses = chunk.mapInPandas(
                self._run_lane, "prompt_sha256 string, response string, error string"
            )
            yield responses.withColumn("call_id", F.lit(None).cast("long")).select(
                *REPLY_COLUMNS
            )

    def _run_lane(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [
                (sha256, *self._call(request_json))
                for sha256, request_json in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(
                responses, columns=["prompt_sha256", "response", "error"]
            )

    def _call(self, request_json: str) -> tuple[str | None, str | None]:
        """Call the model with retries and return ``(response, None)`` or ``(None, last error)``."""
        for _ in range(self.attempts):
            self._wait_for_turn(TaskContext.get().partitionId())
            try:
                return self.complete(request_json), None
            except Exception as exc:
                error = format_error(exc)
                if not is_transient(exc):
                    break
        return None, error

    def _wait_for_turn(self, partition_id: int) -> None:
        if self.seconds_per_call:
            time.sleep(
                (partition_id * self.seconds_per_call - time.time())
                % (self.lanes * self.seconds_per_call)
            )


def _in_hash_range(index: int, num_ranges: int) -> Column:
    """Return a predicate for prompts in range ``index`` of ``num_ranges`` equal ranges of the hash space."""
    low, high = (
        f"{(boundary << 64) // num_ranges:016x}" for boundary in (index, index + 1)
    )
    meets_lower_bound = F.col("prompt_sha256") >= low
    return (
        meets_lower_bound
        if index == num_ranges - 1
        else meets_lower_bound & (F.col("prompt_sha256") < high)
    )


@dataclass(frozen=True)
class ChatEndpoint:
    """A ``complete`` callable for hosted models that implement the chat completions API."""

    url: str
    model: str
    key: str = field(repr=False)
    timeout_s: float = 60.0
    transport: Transport = http_request

    def __call__(self, request_json: str) -> str:
        body = json.loads(request_json) | {
            "model": self.model,
            "response_format": {"type": "json_object"},
        }
        headers = {
            "Authorization": f"Bearer {self.key}",
            "Content-Type": "application/json",
        }
        response = json.loads(
            self.transport(self.url, headers, json.dumps(body), self.timeout_s)
        )
        content = response["choices"][0]["message"]["content"]
        if not isinstance(content, str):
            raise ValueError("the reply holds no text")
        return content
