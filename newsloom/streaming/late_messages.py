"""Detects messages more than one run interval behind the latest timestamp already seen in their partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from newsloom.operators.running import range_partition_rows, with_running_aggregates
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.message_log import MESSAGE_KEY, PARTITION
from newsloom.sources.store import Store
from newsloom.streaming.runner import run_stream


class LateMessages:
    """Appends late messages to a side output. Each partition must arrive in offset order.

    Only the maximum timestamp per partition is carried between batches. It is stored in a table rather than in
    per-key streaming state, which would send a whole partition through one task.
    """

    NAME = "late_messages"

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self._settings = settings
        self._progress = store.progress(self.NAME)
        self._newest = store.folded_table(
            "newest_message_times", _max_timestamp_per_partition
        )
        self.table = store.table(self.NAME)

    def run(self, messages: DataFrame) -> None:
        run_stream(
            messages.select(*MESSAGE_KEY, "msg_ts"),
            self._handle,
            self._progress,
            self._settings,
        )

    def _handle(self, batch: DataFrame, label: str) -> None:
        # The stored timestamps have null offsets, so they sort first. They are updated last, so that a batch
        # retried before its output is written still sees the previous timestamps.
        messages = (
            batch.unionByName(self._newest.read(), allowMissingColumns=True)
            if self._newest.exists()
            else batch
        )
        self.table.append(find_late_messages(messages, self._settings), label)
        self._newest.merge(batch, label)


def find_late_messages(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return late messages with the maximum preceding timestamp (``newest_before``) and their lag in seconds."""
    partitioned = range_partition_rows(messages, PARTITION, ["msg_offset"])
    return (
        with_running_aggregates(
            partitioned,
            PARTITION,
            ["msg_offset"],
            {"newest_before": (F.max, F.col("msg_ts"))},
        )
        .filter(
            micros_between("msg_ts", "newest_before")
            > settings.run_seconds * MICROS_PER_SECOND
        )
        .select(
            *MESSAGE_KEY,
            "msg_ts",
            "newest_before",
            seconds_between("msg_ts", "newest_before").alias("late_s")
        )
    )


def _max_timestamp_per_partition(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*PARTITION).agg(F.max("msg_ts").alias("msg_ts"))
