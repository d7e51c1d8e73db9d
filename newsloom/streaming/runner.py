"""Runs streaming queries with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newsloom.settings import DEFAULTS, Settings

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Takes a micro-batch and its label, which serves as the idempotency key for writes.
BatchHandler = Callable[[DataFrame, str], None]


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    settings: Settings = DEFAULTS,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``handler``, resuming from ``checkpoint_path``. Failures propagate to the caller.

    After a restart, Spark retries the unfinished batch. Its label is unchanged, so tables that already
    committed it skip it. The label includes the query ID because a stream started with a new checkpoint
    numbers its batches from zero again, and their labels must not collide with earlier ones.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}.{batch_id}")

    interval = settings.trigger_seconds
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _shuffle_partitions(stream.sparkSession, settings.state_partitions):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stateful_batch_handler(
    write: BatchHandler, is_written: Callable[[str], bool]
) -> BatchHandler:
    """Wrap ``write`` to evaluate already-written batches too, since Spark commits state only for computed batches."""

    def process_batch(batch: DataFrame, label: str) -> None:
        if is_written(label):
            batch.write.format("noop").mode("append").save()
        else:
            write(batch, label)

    return process_batch


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override shuffle partitions, the only way to set a starting query's number of state stores."""
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, count or previous)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
