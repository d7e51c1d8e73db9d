"""Time-based train/test split for model evaluation, with the last week held out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import DAY, period_index

DAYS_PER_WEEK = 7


def first_test_day(articles: DataFrame) -> int:
    """Return the first of the seven UTC days that end with the latest article, in epoch days."""
    last_day = articles.agg(period_index(F.max("ingest_ts"), DAY)).first()[0]
    return (last_day or 0) - DAYS_PER_WEEK + 1


def split_at_day(articles: DataFrame, day: int) -> tuple[DataFrame, DataFrame]:
    """Split articles into those before ``day`` and those on or after it. Both filters are pushed down to Parquet."""
    is_before_cutoff = F.col("ingest_ts") < F.timestamp_seconds(F.lit(day * DAY))
    return articles.filter(is_before_cutoff), articles.filter(~is_before_cutoff)
