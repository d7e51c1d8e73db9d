"""Transformations on the model call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.ranking import top_per_group
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.http import FIRST_SERVER_ERROR_STATUS, TRANSIENT_STATUSES

GAVE_UP = "gave_up"


def apply_call_policy(calls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each logged prompt's outcome under the live client's retry policy, to test it without paying for calls.

    A prompt's calls are replayed in order. A response ends the request as ``answered``, and a permanent failure as
    ``refused``. After ``model_attempts`` transient failures, or at the end of the log, the outcome is ``gave_up``.
    Responses are joined back after the replay to keep them out of the sort.
    """
    status = F.col("http_status")
    is_transient = (
        status.isNull()
        | status.isin(*TRANSIENT_STATUSES)
        | (status >= FIRST_SERVER_ERROR_STATUS)
    )
    outcome = (
        F.when(F.col("response").isNotNull(), "answered")
        .when(is_transient, GAVE_UP)
        .otherwise("refused")
    )
    call_outcomes = calls.select(
        "prompt_sha256",
        "call_id",
        status.alias("last_status"),
        outcome.alias("outcome"),
    ).distinct()

    attempt = F.struct(
        F.col("rank_no").alias("attempts"), "outcome", "call_id", "last_status"
    )
    final_attempts = (
        top_per_group(
            call_outcomes, ["prompt_sha256"], ["call_id"], settings.model_attempts
        )
        .groupBy("prompt_sha256")
        .agg(
            F.coalesce(
                F.min(F.when(F.col("outcome") != GAVE_UP, attempt)), F.max(attempt)
            ).alias("last")
        )
        .select("prompt_sha256", "last.*")
    )
    responses = (
        calls.filter(F.col("response").isNotNull())
        .select("call_id", "response")
        .dropDuplicates(["call_id"])
    )
    return final_attempts.join(responses, "call_id", "left").select(
        *final_attempts.columns, "response"
    )
