"""Deduplicates streams of landed articles, where repeated polls deliver the same URL many times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.cleaning import clean, clean_field, with_empty_url_key
from newsloom.operators.versions import ARRIVAL_ORDER
from newsloom.records import PROCESSED_FIELDS
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.store import Store
from newsloom.streaming.runner import stateful_batch_handler, run_stream

_VERSION_COLUMNS = ("article_id", "ingest_ts", *PROCESSED_FIELDS)


class NewUrls:
    """Deduplicates articles by URL, keeping the first to arrive. Articles with an empty URL are all kept."""

    NAME = "new_articles"

    # Number of salt buckets in the first deduplication pass, which keeps a hot URL from overloading one task.
    SALTS = 16

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self._settings = settings
        self._progress = store.progress(self.NAME)
        self.table = store.table(self.NAME)

    def run(self, articles: DataFrame) -> None:
        deduplicated = (
            with_empty_url_key(
                articles.filter(F.col("url").isNotNull()).withColumn(
                    "url", clean_field("url")
                )
            )
            .withColumn("salt", F.pmod(F.hash("article_id"), F.lit(self.SALTS)))
            .dropDuplicates(["url", "solo_id", "salt"])
            .drop("salt")
            .dropDuplicates(["url", "solo_id"])
        )
        handler = stateful_batch_handler(self.table.append, self.table.holds)
        run_stream(deduplicated, handler, self._progress, self._settings)


class LatestVersions:
    """Maintains the latest cleaned version of each URL. A late, older version is counted but does not replace it."""

    NAME = "latest_articles"

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self._settings = settings
        self._progress = store.progress(self.NAME)
        self.table = store.folded_table(self.NAME, _latest_per_url)

    def run(self, articles: DataFrame) -> None:
        versions = (
            clean(articles)
            .filter(F.col("url") != "")
            .selectExpr(*_VERSION_COLUMNS, "ingest_ts AS first_seen", "1L AS sightings")
        )
        run_stream(versions, self.table.merge, self._progress, self._settings)


def _latest_per_url(sightings: DataFrame) -> DataFrame:
    return (
        sightings.groupBy("url")
        .agg(
            F.max_by(F.struct(*_VERSION_COLUMNS), F.struct(*ARRIVAL_ORDER)).alias(
                "newest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .select("newest.*", "first_seen", "sightings")
    )
