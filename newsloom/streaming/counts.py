"""Windowed streaming counts. Running totals are kept in Spark state; each batch upserts only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.names import place_mentions
from newsloom.operators.taxonomy import with_topic_or_other
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.store import Store
from newsloom.sources.tables import KeyedTable
from newsloom.streaming.runner import stateful_batch_handler, run_stream


class TopicWindows:
    """Counts articles, words and distinct sources per topic in tumbling windows of one run interval.

    Totals are grouped by source, so the state holds two counters per key instead of unbounded sets.
    """

    NAME = "topic_windows"

    def __init__(
        self, topic_labels: DataFrame, store: Store, settings: Settings = DEFAULTS
    ) -> None:
        self._topic_labels = topic_labels
        self._settings = settings
        self._progress = store.progress(self.NAME)
        self._table = store.keyed_table(self.NAME, ["window_start", "topic", "source"])

    def run(self, articles: DataFrame) -> None:
        totals = (
            with_topic_or_other(articles, self._topic_labels)
            .groupBy(
                F.window("ingest_ts", f"{self._settings.run_minutes} minutes"),
                "topic",
                "source",
            )
            .agg(F.count("*").alias("articles"), F.sum("word_count").alias("words"))
        )
        _upsert_changes(totals, self._table, self._progress, self._settings)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy("window_start", "topic")
            .agg(
                F.sum("articles").alias("articles"),
                F.sum("words").alias("words"),
                F.count("*").alias("sources"),
            )
        )


class PlaceWindows:
    """Tracks places mentioned by at least three articles in a six-hour window that slides hourly."""

    NAME = "place_windows"
    MIN_ARTICLES = 3

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self._settings = settings
        self._progress = store.progress(self.NAME)
        self._table = store.keyed_table(self.NAME, ["window_start", "place"])

    def run(self, articles: DataFrame) -> None:
        # Counts only increase, so a row that has reached the threshold never needs to be retracted.
        totals = (
            place_mentions(articles, "ingest_ts")
            .groupBy(F.window("ingest_ts", "6 hours", "1 hour"), "place")
            .agg(F.count("*").alias("articles"), F.max("ingest_ts").alias("last_seen"))
            .filter(F.col("articles") >= self.MIN_ARTICLES)
        )
        _upsert_changes(totals, self._table, self._progress, self._settings)

    def read(self) -> DataFrame:
        return self._table.read()


def _upsert_changes(
    totals: DataFrame, table: KeyedTable, checkpoint_path: str, settings: Settings
) -> None:
    updates = totals.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )
    run_stream(
        updates,
        stateful_batch_handler(table.merge, table.storage.holds),
        checkpoint_path,
        settings,
        "update",
    )
