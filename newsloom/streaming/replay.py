"""Replays stored tables, unchanged, through a streaming job to backfill it or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.session import scratch_folder, spool, estimate_task_count
from newsloom.settings import Settings
from newsloom.sources.files import Folder
from newsloom.sources.message_log import PARTITION
from newsloom.streaming.runner import SHUFFLE_PARTITIONS

NUM_DELIVERIES = 3


def assign_deliveries_by_hash(df: DataFrame, *key_columns: str) -> DataFrame:
    """Assign each row's ``delivery`` by key hash, so deliveries are evenly sized and independent of event time."""
    return df.withColumn(
        "delivery", F.pmod(F.xxhash64(*key_columns), F.lit(NUM_DELIVERIES))
    )


def assign_deliveries_by_offset(messages: DataFrame) -> DataFrame:
    """Assign each message's ``delivery`` so that every partition arrives in offset order, as from a broker."""
    offset = F.col("msg_offset").cast("double")
    offset_ranges = spool(
        messages.groupBy(*PARTITION).agg(
            F.min(offset).alias("low"), F.max(offset).alias("high")
        )
    )
    normalized_offset = (offset - F.col("low")) / (F.col("high") - F.col("low") + 1)
    delivery = F.least(
        F.floor(normalized_offset * NUM_DELIVERIES), F.lit(NUM_DELIVERIES - 1)
    )
    return skew_join(messages, offset_ranges, PARTITION).select(
        *messages.columns, delivery.alias("delivery")
    )


def derive_stream_settings(table: DataFrame) -> Settings:
    """Return settings with state partitions capped by table size, since each adds overhead to every batch."""
    return Settings(
        state_partitions=estimate_task_count(
            table, int(table.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        )
    )


def replay(job: Callable[..., object], *tables: DataFrame) -> None:
    """Publish the tables as files, one ``delivery`` at a time, and run ``job`` after each delivery.

    ``job`` takes one stream per table. It is restarted every time and must resume from its own checkpoint.
    """
    sources = [_ReplaySource(table) for table in tables]
    for delivery in range(NUM_DELIVERIES):
        job(*(source.deliver(delivery) for source in sources))


class _ReplaySource:
    def __init__(self, table: DataFrame) -> None:
        self._rows = table.drop("delivery")
        self._folder = Folder(table.sparkSession, scratch_folder(table.sparkSession))
        table.write.partitionBy("delivery").parquet(self._folder.path)

    def deliver(self, delivery: int) -> DataFrame:
        partition_dir = f"delivery={delivery}"
        if not self._folder.names(partition_dir):
            self._rows.limit(0).write.parquet(self._folder.child(partition_dir))
        self._folder.publish(partition_dir, f"arrived-{delivery}")
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self._folder.child("arrived-*")
        )
