"""Storage for job output: one root folder with a fixed layout."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import scratch_folder
from newsloom.sources.message_log import MessageLog
from newsloom.sources.tables import AppendTable, AggregateTable, KeyedTable


class Store:
    """Holds topics, tables, quarantined rows and streaming checkpoints. Rerun a job with the same store to resume it.

    ``<root>/tables`` has the same layout as an input folder, so reports can run directly on job output.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def log(self, topic: str) -> MessageLog:
        return MessageLog(AppendTable(self.spark, self.path(f"topics/{topic}")), topic)

    def table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.path(f"tables/{name}.parquet"))

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.table(name), keys)

    def folded_table(
        self, name: str, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> AggregateTable:
        return AggregateTable(self.table(name), aggregate_fn)

    def quarantine(self, job: str) -> AppendTable:
        return AppendTable(self.spark, self.path(f"quarantine/{job}"))

    def progress(self, job: str, topic: str | None = None) -> str:
        """Return the checkpoint location for a streaming job, optionally scoped to one topic."""
        return self.path(f"progress/{job}.{topic}" if topic else f"progress/{job}")

    def save_result(self, name: str, df: DataFrame) -> DataFrame:
        """Save a new version of a fully recomputed result and read it back from storage."""
        self._editions(name).append(df)
        return self.result(name)

    def result(self, name: str) -> DataFrame:
        """Read the latest version of a saved result."""
        versions = self._editions(name)
        return versions.read(versions.batches(last=1))

    def _editions(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.path(f"results/{name}"))
