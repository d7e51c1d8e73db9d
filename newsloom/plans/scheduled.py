"""Scheduled runs of the full pipeline, with backfills, reruns and a ledger of per-run counts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import period_start
from newsloom.operators.feeds import ITEM_KEY, validate_items
from newsloom.operators.joins import skew_join
from newsloom.plans.end_to_end import NewsFlow
from newsloom.session import spool
from newsloom.sources.tables import AppendTable, new_batch_label

JOB = "scheduled_runs"
ARTICLES_TABLE = "scheduled_articles"
LEDGER_TABLE = "run_ledger"
RUN_KEY_COLUMNS = ("run_start", "execution")


class ScheduledRuns:
    """Runs the pipeline in scheduled intervals, assigning responses by fetch time even if they arrive late.

    An execution processes any number of runs in a single pass and tags each row with its run and execution.
    The ledger is written last and records the committed execution for each run. A rerun therefore replaces
    that run's articles, rejects and counts atomically without affecting other runs, and an interrupted
    execution replaces nothing.
    """

    def __init__(self, flow: NewsFlow) -> None:
        self._flow = flow
        self._articles = flow.store.table(ARTICLES_TABLE)
        self._rejects = flow.store.quarantine(JOB)
        self._ledger = flow.store.keyed_table(LEDGER_TABLE, ["run_start"])

    def run(
        self,
        responses: DataFrame,
        first: datetime | None = None,
        last: datetime | None = None,
        retry_failed_calls: bool = False,
    ) -> None:
        """Process or reprocess the runs covering ``first`` through ``last``, inclusive. Defaults to all runs.

        On a rerun, items without a valid model response stay quarantined unless ``retry_failed_calls`` is set.
        A failure in one run does not prevent a later run from calling the model with the same text.
        """
        execution_id = new_batch_label()
        in_range = responses.filter(self._in_range(first, last))

        def with_run_key(df: DataFrame, ts_column: str = "fetched_at") -> DataFrame:
            return df.withColumns(
                {
                    "run_start": self._run_start(F.col(ts_column)),
                    "execution": F.lit(execution_id),
                }
            )

        items = validate_items(in_range, self._flow.settings.item_limit)
        prior_failures = None
        if self._ledger.exists() and not retry_failed_calls:
            analysis_rejects = self.rejects().filter(
                self._in_range(first, last) & (F.col("stage") == "analyze")
            )
            prior_failures = spool(
                analysis_rejects.drop("run_start").join(
                    in_range.select("poll_id"), "poll_id", "left_semi"
                )
            )
            items = items.join(prior_failures, list(ITEM_KEY), "left_anti")
        with self._flow.stages(items, execution_id) as (articles, rejects):
            all_rejects = (
                rejects
                if prior_failures is None
                else rejects.unionByName(prior_failures)
            )
            self._articles.append(with_run_key(articles, "ingest_ts"), execution_id)
            self._rejects.append(with_run_key(all_rejects), execution_id)
        loaded = self._articles.read_batch(execution_id)
        quarantined = self._rejects.read_batch(execution_id)
        self._ledger.merge(_ledger_entries(with_run_key(in_range), loaded, quarantined))

    def ledger(self) -> DataFrame:
        """Return one row per run that had at least one response."""
        return self._ledger.read().drop("execution")

    def articles(self) -> DataFrame:
        """Return the warehouse articles from each run's latest committed execution."""
        return self._current(self._articles)

    def rejects(self) -> DataFrame:
        return self._current(self._rejects)

    def latest_run(self) -> datetime | None:
        epoch_seconds = self.ledger().agg(F.unix_seconds(F.max("run_start"))).first()[0]
        return (
            None
            if epoch_seconds is None
            else datetime.fromtimestamp(epoch_seconds, UTC)
        )

    def _current(self, table: AppendTable) -> DataFrame:
        return skew_join(
            table.read(),
            self._ledger.read().select(*RUN_KEY_COLUMNS),
            RUN_KEY_COLUMNS,
            "left_semi",
        ).drop("execution")

    def _run_start(self, timestamp: Column) -> Column:
        return period_start(timestamp, self._flow.settings.run_seconds)

    def _in_range(self, first: datetime | None, last: datetime | None) -> Column:
        """Build a range predicate directly on ``fetched_at`` so it can be pushed down to the Parquet scan."""
        condition = F.lit(True)
        if first:
            condition &= F.col("fetched_at") >= self._run_start(F.lit(first))
        if last:
            next_run_ts = last + timedelta(seconds=self._flow.settings.run_seconds)
            condition &= F.col("fetched_at") < self._run_start(F.lit(next_run_ts))
        return condition


def _ledger_entries(
    responses: DataFrame, loaded: DataFrame, rejects: DataFrame
) -> DataFrame:
    events = (
        responses.select(*RUN_KEY_COLUMNS, "source")
        .unionByName(
            loaded.select(*RUN_KEY_COLUMNS, "word_count"), allowMissingColumns=True
        )
        .unionByName(
            rejects.filter(F.col("stage") != "ingest").select(
                *RUN_KEY_COLUMNS, "stage"
            ),
            allowMissingColumns=True,
        )
    )
    return events.groupBy(*RUN_KEY_COLUMNS).agg(
        F.count("source").alias("responses"),
        F.count_distinct("source").alias("feeds"),
        (F.count("word_count") + F.count("stage")).alias("published"),
        F.count("word_count").alias("loaded"),
        F.count("stage").alias("analysis_rejects"),
        F.coalesce(F.sum("word_count"), F.lit(0)).alias("loaded_words"),
    )
