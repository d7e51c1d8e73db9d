"""Seven-day forecast of daily article volume per topic, used to plan model calls and capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import DAY, period_index
from newsloom.learning.holdout import DAYS_PER_WEEK
from newsloom.operators.taxonomy import with_topic_or_other
from newsloom.records import OTHER_TOPIC
from newsloom.session import checkpoint

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.9


def forecast_week(
    articles: DataFrame, topic_labels: DataFrame, first_day: int
) -> DataFrame:
    """Return ``actual`` and ``forecast`` counts per topic for the seven days from ``first_day`` (in epoch days).

    The forecast is the weekday's average volume times the topic's share, both exponentially weighted over earlier
    days only. Pooling across topics for the volume and across weekdays for the share averages out most daily noise.
    """
    daily_counts = checkpoint(
        with_topic_or_other(articles, topic_labels)
        .groupBy(
            (period_index("ingest_ts", DAY) - first_day).cast("int").alias("offset"),
            "topic",
        )
        .agg(F.count("*").alias("actual"))
    )
    recency_weight = F.pow(WEEKLY_DECAY, F.ceil(-F.col("offset") / DAYS_PER_WEEK) - 1)
    history = daily_counts.filter(F.col("offset") < 0).withColumn(
        "weighted", F.col("actual") * recency_weight
    )
    weekday_offset = F.pmod("offset", F.lit(DAYS_PER_WEEK)).alias("offset")
    weekday_totals = history.groupBy(weekday_offset).agg(
        F.sum("weighted").alias("on_weekday")
    )
    topic_totals = history.groupBy("topic").agg(F.sum("weighted").alias("of_topic"))

    # Days without articles have no row, so derive each weekday's total weight from the length of the history.
    history_weeks = F.floor(
        (F.col("offset") - history.agg(F.min("offset")).scalar()) / DAYS_PER_WEEK
    )
    volume = F.try_divide(
        F.col("on_weekday") * (1 - WEEKLY_DECAY), 1 - F.pow(WEEKLY_DECAY, history_weeks)
    )
    share = F.try_divide("of_topic", history.agg(F.sum("weighted")).scalar())

    other_topic = articles.sparkSession.range(1).select(F.lit(OTHER_TOPIC))
    return (
        topic_labels.select("topic")
        .union(other_topic)
        .distinct()
        .withColumn("offset", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .join(daily_counts, ["offset", "topic"], "left")
        .join(weekday_totals, "offset", "left")
        .join(topic_totals, "topic", "left")
        .select(
            F.date_from_unix_date(F.col("offset") + first_day).alias("day"),
            "topic",
            F.zeroifnull("actual").alias("actual"),
            F.round(F.zeroifnull(volume * share), 6).alias("forecast"),
        )
    )
