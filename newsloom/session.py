"""Spark session setup and the shared directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike legacy INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams that accept arbitrarily late data never evict state, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Below the per-core threshold, Parquet data has too few row groups to use every core.
# Below the per-task threshold, task startup overhead outweighs the gain from parsing in parallel.
_SMALL_BYTES_PER_CORE = 4 << 20
_MIN_BYTES_PER_TASK = 192 << 10
_MIN_OUTPUT_PER_TASK = 50_000
_MAX_OUTPUT_PER_TASK = 4_000_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("newsloom").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="newsloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/newsloom-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate lineage with a reliable checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as a Parquet table.

    This enables column pruning downstream and lets Spark choose between a broadcast and a shuffle join from
    the actual size rather than an estimate derived from the inputs.
    """
    path = scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_task_count(table: DataFrame, max_tasks: int) -> int:
    """Estimate a task count from a stored table's size, capped at ``max_tasks``."""
    return max(1, min(max_tasks, stored_bytes(table) // _MIN_BYTES_PER_TASK))


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small stored table across cores before expensive per-row work. Large tables are unchanged."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    tasks = estimate_task_count(table, cores)
    return (
        table.repartition(tasks)
        if tasks > 1 and stored_bytes(table) < cores * _SMALL_BYTES_PER_CORE
        else table
    )


def repartition_by_output_size(
    rows: DataFrame, fan_out: Column, rows_per_task: int = _MAX_OUTPUT_PER_TASK
) -> DataFrame:
    """Repartition by expected output size, where each input row will explode into ``fan_out`` rows.

    Adaptive query execution sizes tasks by their input, so it cannot account for this fan-out.
    """
    materialized = spool(rows)
    output_count = materialized.agg(F.sum(fan_out)).first()[0] or 1
    min_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        output_count // _MIN_OUTPUT_PER_TASK,
    )
    return materialized.repartition(
        max(math.ceil(output_count / rows_per_task), min_partitions)
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect small, configuration-sized data to the driver. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def stored_bytes(table: DataFrame) -> int:
    """Return a stored table's size in bytes from the optimized plan's statistics."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
