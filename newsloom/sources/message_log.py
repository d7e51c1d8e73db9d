"""A Parquet-backed message log for one topic, with the same columns as the ``topic_messages`` input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.sources.tables import AppendTable

POSITION = ("partition_no", "msg_offset")
PARTITION = ("topic_name", "partition_no")
MESSAGE_KEY = ("topic_name", *POSITION)
MESSAGE_COLUMNS = (*MESSAGE_KEY, "msg_ts", "msg_key", "msg_value")

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33
_ORIGIN = "origin_"


class MessageLog:
    """An append-only log. Each message stores the key of its source row in ``origin_*`` columns."""

    def __init__(self, table: AppendTable, topic: str) -> None:
        self.table = table
        self.topic = topic

    def append(
        self, df: DataFrame, origin_keys: Sequence[str], label: str | None = None
    ) -> None:
        """Publish the ``msg_value`` column with null message keys.

        Each Spark partition becomes a log partition, and offsets hold the batch number in their high bits. This
        keeps offsets unique per partition and increasing across batches, without a shuffle to number the rows.
        """
        row_number = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        messages = df.select(
            F.lit(self.topic).alias("topic_name"),
            F.spark_partition_id().alias("partition_no"),
            (row_number + (self.table.next_batch_number() << _ROW_BITS)).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("msg_ts"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            *(F.col(key).alias(_ORIGIN + key) for key in origin_keys),
        )
        self.table.append(messages, label)

    def read(self) -> DataFrame:
        return self.table.read()

    def stream(self, max_batch_bytes: int = 0) -> DataFrame:
        return self.table.stream(max_batch_bytes)

    def unseen(
        self,
        df: DataFrame,
        origin_keys: Sequence[str],
        label: str | None = None,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Return the source rows that have not been published yet."""
        return self.table.unseen(df, origin_keys, label, _ORIGIN, within)


def origin_columns(origin_keys: Sequence[str]) -> list[Column]:
    """Return the ``origin_*`` key columns aliased to their original names."""
    return [F.col(_ORIGIN + key).alias(key) for key in origin_keys]
