"""Deduplication and revision history for articles appended by repeated polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import digest
from newsloom.functions.urls import canonical_url, is_web_url
from newsloom.operators.cleaning import with_empty_url_key
from newsloom.operators.running import range_partition_rows, with_running_aggregates
from newsloom.records import RAW_FIELDS
from newsloom.session import checkpoint

ARRIVAL_ORDER = ("ingest_ts", "article_id")


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate on the six raw fields, keeping the earliest row and adding ``copies`` and ``last_seen``.

    Edited versions remain separate rows, and rows with an empty URL are never treated as duplicates.
    """
    other_columns = [
        name for name in articles.columns if name not in (*RAW_FIELDS, *ARRIVAL_ORDER)
    ]
    return (
        with_empty_url_key(articles)
        .groupBy(F.xxhash64("url"), "solo_id", *RAW_FIELDS)
        .agg(
            F.min_by(
                F.struct(*ARRIVAL_ORDER, *other_columns), F.struct(*ARRIVAL_ORDER)
            ).alias("first"),
            F.count("*").alias("copies"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .select("*", "first.*")
        .select(*articles.columns, "copies", "last_seen")
    )


def build_revisions(articles: DataFrame) -> DataFrame:
    """Build each URL's revision history (SCD Type 2), with revision numbers and validity intervals.

    Consecutive rows with the same title and content form one revision. Reverting to earlier text starts a new one.
    """
    snapshots = articles.filter(F.col("url") != "").select(
        "url",
        *ARRIVAL_ORDER,
        digest("title").alias("title"),
        digest("content").alias("content"),
    )
    partitioned = range_partition_rows(checkpoint(snapshots), ["url"], ARRIVAL_ORDER)
    lag_measure = {"previous": (F.max, F.struct(*ARRIVAL_ORDER, "title", "content"))}
    change_flags = {
        f"{field}_changed": F.coalesce(
            F.col(field) != F.col("previous")[field], F.lit(False)
        )
        for field in ("title", "content")
    }
    flagged = with_running_aggregates(
        partitioned, ["url"], ARRIVAL_ORDER, lag_measure
    ).withColumns(change_flags)

    is_edit = (F.col("title_changed") | F.col("content_changed")).cast("long")
    numbered = with_running_aggregates(
        checkpoint(flagged.drop("previous", "title", "content")),
        ["url"],
        ARRIVAL_ORDER,
        {"edits": (F.sum, is_edit)},
    ).withColumn("own", (F.coalesce("edits", F.lit(0)) + is_edit + 1).cast("int"))

    # Also emit each edit under the previous revision, to set that revision's valid_to.
    is_own_revision = F.col("revision") == F.col("own")
    return (
        numbered.withColumn(
            "revision", F.explode(F.sequence(F.col("own") - is_edit.cast("int"), "own"))
        )
        .groupBy("url", "revision")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, *change_flags)).alias("first"),
            F.max(F.when(~is_own_revision, F.col("ingest_ts"))).alias("valid_to"),
            F.count_if(is_own_revision).alias("sightings"),
        )
        .select(
            "url",
            "revision",
            "first.article_id",
            F.col("first.ingest_ts").alias("valid_from"),
            "valid_to",
            "sightings",
            "first.title_changed",
            "first.content_changed",
        )
    )


def count_url_variants(articles: DataFrame) -> DataFrame:
    """Count ``articles`` and distinct variants (``spellings``) per ``canonical_url``, with its ``first_article_id``."""
    variant_counts = (
        articles.filter(is_web_url(F.col("url")))
        .groupBy("url")
        .agg(
            F.count("*").alias("articles"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        )
    )
    return variant_counts.groupBy(
        canonical_url(F.col("url")).alias("canonical_url")
    ).agg(
        F.sum("articles").alias("articles"),
        F.count("*").alias("spellings"),
        F.min("first")["article_id"].alias("first_article_id"),
    )
