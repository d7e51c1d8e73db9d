"""Simulate retry policies against the feed request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions import strict_json
from newsloom.operators.joins import skew_join
from newsloom.operators.ranking import top_per_group
from newsloom.operators.running import range_partition_rows, with_running_aggregates
from newsloom.session import spool, repartition_if_small
from newsloom.settings import DEFAULTS, Settings

FIRST_ERROR_STATUS = 400
THROTTLED_STATUS = 429

# Possible attempt results when the response body is also validated.
USABLE = "ok"
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"


def attempt_succeeded() -> Column:
    """Return whether the attempt got a non-error HTTP status. A timeout has no status and counts as a failure."""
    return F.coalesce(F.col("http_status") < FIRST_ERROR_STATUS, F.lit(False))


def apply_fetch_policy(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each logged poll's outcome under the retry policy, to evaluate a policy without calling the feeds.

    Attempts are replayed in order until one succeeds or ``fetch_attempts`` is reached. ``total_ms`` sums their
    durations and the retry delays between them, using the timeout for any unknown duration.
    """
    elapsed = F.coalesce(
        "elapsed_ms", F.lit(int(settings.fetch_timeout_s * 1000))
    ).alias("elapsed_ms")
    attempt = F.struct(
        "attempt_no",
        "source",
        "http_status",
        elapsed,
        attempt_succeeded().alias("succeeded"),
    )
    allowed = F.col("allowed")
    n_attempts = F.col("attempts")
    first_success = F.nullif(F.array_position(allowed["succeeded"], True), F.lit(0))
    last_attempt = F.element_at(allowed, n_attempts)
    delay_ms = (n_attempts - 1).cast("long") * int(settings.fetch_pause_s * 1000)
    return (
        top_per_group(
            attempts.distinct(), ["poll_id"], ["attempt_no"], settings.fetch_attempts
        )
        .groupBy("poll_id")
        .agg(F.sort_array(F.collect_list(attempt)).alias("allowed"))
        .withColumn("attempts", F.coalesce(first_success, F.size(allowed)).cast("int"))
        .select(
            "poll_id",
            allowed[0]["source"].alias("source"),
            "attempts",
            last_attempt["succeeded"].alias("succeeded"),
            last_attempt["http_status"].alias("last_status"),
            F.aggregate(
                F.slice(allowed["elapsed_ms"], 1, n_attempts),
                delay_ms,
                lambda acc, x: acc + x,
            ).alias("total_ms"),
        )
    )


def simulate_polls_with_json_retry(
    attempts: DataFrame, responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay each source's logged polls, treating a non-JSON response as a retryable error.

    A poll that needs more attempts than it logged continues with those of the source's later polls, without
    consuming them. Returns ``attempts``, ``bad_bodies``, the last attempt's ``outcome`` and start time
    (``fetched_at``), and the ``payload`` if it is usable. Payloads are joined last, and a high-volume source is
    split across range partitions.
    """
    descending_keys = {
        "_poll": F.bitwise_not("poll_id"),
        "_attempt": F.bitwise_not("attempt_no"),
    }
    order_by = list(descending_keys)
    current = F.array(F.struct("result", "poll_id", "started_at"))
    log = range_partition_rows(
        _with_attempt_result(attempts, responses).withColumns(
            descending_keys | {"allowed": current}
        ),
        ["source"],
        order_by,
    )
    lookahead = F.struct(*order_by, "allowed")
    for _ in range(settings.fetch_attempts - 1):
        log = with_running_aggregates(
            log, ["source"], order_by, {"next": (F.max, lookahead)}
        )
        log = spool(
            log.withColumn(
                "allowed", F.coalesce(F.concat(current, "next.allowed"), current)
            ).drop("next")
        )

    allowed = F.col("allowed")
    n_attempts = F.col("attempts")
    first_usable = F.nullif(F.array_position(allowed["result"], USABLE), F.lit(0))
    non_json_results = F.filter(
        F.slice(allowed["result"], 1, n_attempts), lambda result: result == NOT_JSON
    )
    polls = (
        log.groupBy("source", "poll_id")
        .agg(F.max(lookahead)["allowed"].alias("allowed"))
        .withColumn("attempts", F.coalesce(first_usable, F.size(allowed)).cast("int"))
        .withColumns(
            {
                "bad_bodies": F.size(non_json_results),
                "last": F.element_at(allowed, n_attempts),
            }
        )
    )
    payloads = responses.select(F.col("poll_id").alias("body_of"), "payload")
    return polls.join(
        payloads, F.col("last.poll_id") == F.col("body_of"), "left"
    ).select(
        "source",
        "poll_id",
        "attempts",
        "bad_bodies",
        F.col("last.result").alias("outcome"),
        F.col("last.started_at").alias("fetched_at"),
        F.when(F.col("last.result") == USABLE, F.col("payload")).alias("payload"),
    )


def _with_attempt_result(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Deduplicate attempts and add their ``result``, using each poll's saved response as the body."""
    json_flags = spool(
        repartition_if_small(responses).select(
            "poll_id", F.expr(strict_json.is_valid("payload")).alias("is_json")
        )
    )
    result = (
        F.when(F.col("http_status").isNull(), NO_ANSWER)
        .when(~attempt_succeeded(), HTTP_ERROR)
        .when(F.col("is_json"), USABLE)
        .otherwise(NOT_JSON)
    )
    deduped = attempts.select(
        "source", "poll_id", "attempt_no", "started_at", "http_status"
    ).distinct()
    return (
        skew_join(deduped, json_flags, ["poll_id"], "left")
        .withColumn("result", result)
        .drop("is_json", "http_status")
    )
