"""Sessionizes each entity's news coverage with a six-hour inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.times import HOUR, period_index, seconds_between
from newsloom.operators.names import entity_mentions
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.store import Store
from newsloom.streaming.runner import run_stream

SESSION_GAP_SECONDS = 6 * HOUR


class EntitySpells:
    """Maintains a table of sessions. A late article may merge two sessions, which a watermark would prevent."""

    NAME = "entity_spells"

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self._settings = settings
        self._progress = store.progress(self.NAME)
        self.table = store.folded_table(self.NAME, merge_spells)

    def run(self, articles: DataFrame) -> None:
        initial_sessions = entity_mentions(articles, "ingest_ts").selectExpr(
            "entity",
            "ingest_ts AS first_seen",
            "ingest_ts AS last_seen",
            "1L AS articles",
        )
        run_stream(initial_sessions, self.table.merge, self._progress, self._settings)


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each entity's sessions that overlap or are less than the session gap apart.

    Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them limits the
    window functions to four rows per entity and day, however often the entity is mentioned.
    """
    aggregations = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("articles").alias("articles"),
    )
    entity_window = Window.partitionBy("entity").orderBy("period")
    previous_end = F.max("last_seen").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.groupBy(
            "entity", period_index("first_seen", SESSION_GAP_SECONDS).alias("period")
        )
        .agg(*aggregations)
        .withColumn(
            "after_quiet",
            seconds_between(previous_end, "first_seen") >= SESSION_GAP_SECONDS,
        )
        .withColumn("spell_no", F.count_if("after_quiet").over(entity_window))
        .groupBy("entity", "spell_no")
        .agg(*aggregations)
        .drop("spell_no")
    )
