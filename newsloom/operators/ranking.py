"""Select the top N rows per group.

Spark applies the row-number limit in every input task before the shuffle, so each task shuffles at most
``limit`` rows per group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``."""
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank_no")


def latest_article_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's latest article by ``ingest_ts``, breaking ties by highest ``article_id``."""
    return first_per_group(df, keys, [F.desc("ingest_ts"), F.desc("article_id")])
