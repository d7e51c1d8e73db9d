"""The warehouse table of analyzed articles that the reports query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import utc_date
from newsloom.records import ANALYZED_SCHEMA
from newsloom.sources.daily import DailyTable
from newsloom.sources.tables import AppendTable

WAREHOUSE_TABLE = "warehouse_articles"
DAY_COLUMN = "ingest_day"

# An article ID packs the batch number, the write task's partition ID and the row number within that task.
_TASK_BITS, _ROW_BITS = 21, 22


class MixedOriginKeysError(RuntimeError):
    """The fused flow and the per-stage jobs use different origin keys, so sharing a table would duplicate rows."""


def load_articles(
    table: AppendTable, articles: DataFrame, label: str | None = None
) -> None:
    """Append articles, assigning each an ``article_id`` that is unique in the table.

    Each batch is partitioned by the UTC date of ``ingest_ts``, which allows partition pruning on ``ingest_day``.
    Rows are rebalanced by day first; otherwise every task would write a small file to every partition.
    Adaptive query execution splits a large day across several tasks.
    """
    partition_id = F.spark_partition_id().cast("long")
    row_index = F.monotonically_increasing_id() - F.shiftleft(partition_id, 33)
    in_range = (F.col("_task") < 1 << _TASK_BITS) & (F.col("_row") < 1 << _ROW_BITS)
    first_id = table.next_batch_number() << (_TASK_BITS + _ROW_BITS)
    article_id = F.when(
        in_range, F.shiftleft("_task", _ROW_BITS) + F.col("_row") + first_id
    ).otherwise(
        F.raise_error("too many tasks, or rows in a task, for one batch of article ids")
    )
    by_day = articles.withColumn(DAY_COLUMN, utc_date("ingest_ts")).hint(
        "rebalance", DAY_COLUMN
    )
    with_ids = by_day.withColumns({"_task": partition_id, "_row": row_index}).select(
        article_id.alias("article_id"), *by_day.columns
    )
    table.append(with_ids, label, partition_by=[DAY_COLUMN])


def require_same_origin_key(table: AppendTable, origin_key: Sequence[str]) -> None:
    """Raise ``MixedOriginKeysError`` if the table was loaded with a key other than ``origin_key``."""
    if table.exists() and origin_key[-1] not in table.columns():
        raise MixedOriginKeysError(
            f"{table.folder.path} is loaded by another job; give this one a store of its own"
        )


def register_warehouse(table: AppendTable, name: str = WAREHOUSE_TABLE) -> None:
    """Register a snapshot of the table's current rows and columns as a temporary view."""
    DailyTable(table, DAY_COLUMN).read().createOrReplaceTempView(name)


def with_all_fields(articles: DataFrame) -> DataFrame:
    """Add any missing ``ANALYZED_SCHEMA`` fields as null columns."""
    missing = [field for field in ANALYZED_SCHEMA if field.name not in articles.columns]
    return articles.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )
