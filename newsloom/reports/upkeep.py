"""Reports on warehouse maintenance jobs: retries and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import period_index
from newsloom.operators.feeds import ITEM_KEY
from newsloom.operators.replies import OK
from newsloom.records import ANALYZED_FIELDS, PROCESSED_FIELDS
from newsloom.settings import DEFAULTS, Settings


def retry_outcomes(
    loaded: DataFrame, rejects: DataFrame, quarantine_history: DataFrame
) -> DataFrame:
    """Classify each article after a retry as ``loaded`` (first attempt), ``recovered`` or still ``quarantined``."""
    is_analyze_stage = F.col("stage") == "analyze"
    first_failures = (
        quarantine_history.filter(is_analyze_stage)
        .groupBy(*ITEM_KEY)
        .agg(F.min_by("reason", "batch").alias("failure"))
    )
    articles = loaded.select(*ITEM_KEY, *ANALYZED_FIELDS).unionByName(
        rejects.filter(is_analyze_stage).select(*ITEM_KEY, *PROCESSED_FIELDS, "reason"),
        allowMissingColumns=True,
    )
    was_retried = F.col("failure").isNotNull()
    status = (
        F.when(~was_retried, "loaded")
        .when(F.col("reason").isNull(), "recovered")
        .otherwise("quarantined")
    )
    return articles.join(first_failures, list(ITEM_KEY), "left").select(
        *ITEM_KEY,
        status.alias("status"),
        F.coalesce("failure", F.lit(OK)).alias("first_outcome"),
        F.when(was_retried, F.coalesce("reason", F.lit(OK))).alias("retry_outcome"),
        *ANALYZED_FIELDS,
    )


def daily_compaction_summary(
    articles: DataFrame,
    stats_before: DataFrame,
    stats_after: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return article control totals per ``day``, with file counts before and after compaction."""
    totals = articles.groupBy("day").agg(
        F.count_distinct(period_index("ingest_ts", settings.run_seconds)).alias("runs"),
        F.count("*").alias("articles"),
        F.sum("word_count").alias("words"),
        F.sum(F.octet_length("content")).alias("content_bytes"),
        F.count_if(F.col("entities").isNull()).alias("null_entities"),
    )
    files_before = stats_before.selectExpr("day", "files AS files_before")
    files_after = stats_after.selectExpr(
        "day", "files AS files_after", "bytes AS stored_bytes"
    )
    return totals.join(files_before, "day").join(files_after, "day")
