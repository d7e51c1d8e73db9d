"""A catalog table of historical and newly analyzed articles, queryable by name in SQL."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import DAY, period_index, utc_date
from newsloom.operators.messages import of_topic
from newsloom.plans.load import decoded_articles
from newsloom.session import stored_bytes
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources import catalog
from newsloom.sources.daily import TARGET_FILE_BYTES, DailyTable
from newsloom.sources.message_log import MESSAGE_KEY
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store


class NamedWarehouse:
    """The catalog table ``name``, backed by ``store`` and partitioned by ``day``, the UTC date of ``ingest_ts``.

    Loads are append-only and skip existing keys, so an interrupted load is safe to rerun. New columns and
    partitions are visible in the catalog as soon as the load completes.
    """

    def __init__(self, name: str, store: Store, settings: Settings = DEFAULTS) -> None:
        self.name = name
        self.settings = settings
        self.table = DailyTable(store.table(f"named.{name}"), "day")
        self.quarantine = store.quarantine(f"named.{name}")

    def attach(self) -> None:
        """Register the stored table in the session catalog with its full schema."""
        catalog.attach(self.table, self.name)

    def load_history(self, articles: DataFrame) -> None:
        """Append articles whose ``article_id`` is not already stored. Missing columns are filled with nulls."""
        self._append(self.table.loads.unseen(articles, ["article_id"]))

    def load_topic(self, messages: DataFrame, registry: SchemaRegistry) -> None:
        """Append new analyzed messages, decoding each with its writer schema, and quarantine invalid ones."""
        pending = of_topic(messages, self.settings.analyzed_topic)
        for sink in (self.table.loads, self.quarantine):
            pending = sink.unseen(pending, MESSAGE_KEY)
        with decoded_articles(pending, registry, self.settings.analyzed_topic) as (
            articles,
            invalid_messages,
        ):
            self._append(articles)
            self.quarantine.append(invalid_messages)

    def merge_files(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact partitions with too many files, refresh the catalog, and return the compacted partition count."""
        compacted_count = self.table.merge_files(target_bytes)
        self.attach()
        return compacted_count

    def _append(self, articles: DataFrame) -> None:
        self.table.append(
            articles.withColumn(self.table.day_column, utc_date("ingest_ts"))
        )
        self.attach()


def repartition_by_run(articles: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Repartition stored articles so that a write partitioned by day never mixes scheduled runs in one file."""
    num_runs = math.ceil(DAY / settings.run_seconds) + 1
    partitions_per_run = 1 + stored_bytes(articles) // (num_runs * TARGET_FILE_BYTES)
    run_index = F.pmod(period_index("ingest_ts", settings.run_seconds), F.lit(num_runs))
    partition_id = run_index * partitions_per_run + F.pmod(
        F.xxhash64("article_id"), F.lit(partitions_per_run)
    )
    return articles.repartitionById(
        num_runs * partitions_per_run, partition_id.cast("int")
    )
