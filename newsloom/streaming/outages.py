"""Detects feed outages: consecutive failures that exceed the attempt limit of a single poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import utc_date
from newsloom.operators.joins import skew_join
from newsloom.operators.polls import attempt_succeeded
from newsloom.operators.ranking import first_per_group
from newsloom.operators.running import range_partition_rows, with_running_aggregates
from newsloom.session import spool
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.store import Store
from newsloom.streaming.runner import run_stream

_ATTEMPT_KEY = ("poll_id", "attempt_no")
_ATTEMPT_ORDER = ("started_at", *_ATTEMPT_KEY)


class FeedOutages:
    """Maintains a table of outages, each keyed by its first attempt.

    A late success may split or cancel an outage, but no outage spans a success. Each batch therefore recomputes,
    per source, only the attempts after the last success preceding its earliest new attempt. That success
    is looked up in a summary per source and day, so older history is not scanned.
    """

    NAME = "feed_outages"

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self._settings = settings
        self._progress = store.progress(self.NAME)
        self._history = store.table("attempt_history")
        self._days = store.folded_table("attempt_days", _aggregate_by_source_and_day)
        self._table = store.keyed_table(self.NAME, _ATTEMPT_KEY)

    def run(self, attempts: DataFrame) -> None:
        outcomes = attempts.select(
            "source", *_ATTEMPT_ORDER, attempt_succeeded().alias("succeeded")
        )
        run_stream(outcomes, self._handle, self._progress, self._settings)

    def read(self) -> DataFrame:
        return self._standing().withColumnRenamed("started_at", "began_at")

    def _standing(self) -> DataFrame:
        return self._table.read().filter(~F.col("withdrawn")).drop("withdrawn")

    def _handle(self, batch: DataFrame, label: str) -> None:
        self._history.append(batch, label)
        last_success = F.when(F.col("succeeded"), F.struct(*_ATTEMPT_ORDER)).alias(
            "last_success"
        )
        self._days.merge(
            batch.select(
                "source", F.col("started_at").alias("first_start"), last_success
            ),
            label,
        )
        cutoffs = spool(self._settled(batch))
        since_micros = cutoffs.agg(F.unix_micros(F.min("since"))).first()[0]
        history = self._history.read().filter(
            F.col("started_at") >= F.timestamp_micros(F.lit(since_micros).cast("long"))
        )

        def filter_after_cutoff(df: DataFrame) -> DataFrame:
            is_after_cutoff = F.col("settled_until").isNull() | (
                F.struct(*_ATTEMPT_ORDER) > F.col("settled_until")
            )
            return (
                skew_join(df, cutoffs, ["source"])
                .filter(is_after_cutoff)
                .select(*df.columns)
            )

        changes = find_outages(
            filter_after_cutoff(history).distinct(), self._settings
        ).withColumn("withdrawn", F.lit(False))
        if self._table.exists():
            tombstones = filter_after_cutoff(self._standing()).withColumn(
                "withdrawn", F.lit(True)
            )
            changes = first_per_group(
                changes.unionByName(tombstones), _ATTEMPT_KEY, ["withdrawn"]
            )
        self._table.merge(changes, label)

    def _settled(self, batch: DataFrame) -> DataFrame:
        """Return, per source in the batch, the success after which to recompute (if any) and the scan start time."""
        earliest_new = batch.groupBy("source").agg(
            F.min("started_at").alias("earliest_new")
        )
        cutoff = F.max(
            F.when(
                F.col("last_success.started_at") < F.col("earliest_new"),
                F.col("last_success"),
            )
        )
        return (
            skew_join(self._days.read(), earliest_new, ["source"])
            .groupBy("source")
            .agg(
                cutoff.alias("settled_until"),
                F.coalesce(cutoff["started_at"], F.min("first_start")).alias("since"),
            )
        )


def _aggregate_by_source_and_day(days: DataFrame) -> DataFrame:
    return (
        days.groupBy("source", utc_date("first_start").alias("day"))
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_success").alias("last_success"),
        )
        .drop("day")
    )


def find_outages(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find the outages in deduplicated attempts. ``recovered_at`` is null for an ongoing outage."""
    # Consecutive failures and the success that ends them share the same count of preceding successes.
    with_success_counts = with_running_aggregates(
        range_partition_rows(attempts, ["source"], _ATTEMPT_ORDER),
        ["source"],
        _ATTEMPT_ORDER,
        {"successes": (F.sum, F.col("succeeded").cast("long"))},
    )
    return (
        with_success_counts.groupBy("source", F.coalesce("successes", F.lit(0)))
        .agg(
            F.min(F.struct(*_ATTEMPT_ORDER)).alias("first"),
            F.count_if(~F.col("succeeded")).alias("failures"),
            F.max(F.when(F.col("succeeded"), F.col("started_at"))).alias(
                "recovered_at"
            ),
        )
        .filter(F.col("failures") > settings.fetch_attempts)
        .select(
            "first.poll_id",
            "first.attempt_no",
            "source",
            "first.started_at",
            "failures",
            "recovered_at",
        )
    )
