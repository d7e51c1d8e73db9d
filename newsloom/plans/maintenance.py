"""Tables derived from the warehouse: current versions, a compacted copy, repaired topics and revision history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.dictionary import build_topic_vocabulary
from newsloom.operators.labelling import repair_topics
from newsloom.operators.messages import (
    dead_letters,
    decode_with_writer_schema,
    clear_valid_payloads,
)
from newsloom.operators.ranking import first_per_group, latest_article_per_group
from newsloom.operators.validation import accepted
from newsloom.operators.versions import deduplicate_articles, build_revisions
from newsloom.records import ANALYZED_FIELDS
from newsloom.session import cached
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.message_log import MESSAGE_KEY, POSITION
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store
from newsloom.sources.warehouse import with_all_fields

UPSERT_JOB = "upsert"
_INITIAL = "initial"


class CurrentArticles:
    """Maintains the latest version of each article, upserted by URL. Rows without a URL are stored separately."""

    def __init__(self, store: Store) -> None:
        self.table = store.keyed_table("current_articles", ["url"])
        self.articles_without_url = store.table("articles_without_url")
        self.changes_without_url = store.table("changes_without_url")
        self.quarantine = store.quarantine(UPSERT_JOB)

    def start_from(self, warehouse: DataFrame) -> None:
        """Initialize the table with the latest warehouse row for each URL, unless it is already initialized."""
        latest_articles = latest_article_per_group(
            warehouse.filter(F.col("url") != ""), ["url"]
        )
        version_columns = (
            F.col("ingest_ts").alias("version_ts"),
            F.lit("kept").alias("action"),
        )
        self.table.merge(
            latest_articles.select(*ANALYZED_FIELDS, *version_columns), _INITIAL
        )
        self.articles_without_url.append(warehouse.filter(F.col("url") == ""), _INITIAL)

    def merge_topic(
        self,
        messages: DataFrame,
        registry: SchemaRegistry,
        settings: Settings = DEFAULTS,
    ) -> None:
        """Upsert the latest analyzed message for each URL, unless the stored version is newer.

        Only changed rows are written, in one atomic step, so the merge is safe to interrupt or rerun.
        """
        with cached(
            clear_valid_payloads(
                decode_with_writer_schema(messages, registry, settings.analyzed_topic)
            )
        ) as decoded:
            changes = with_all_fields(
                accepted(decoded).select(*MESSAGE_KEY, "msg_ts", "record.*")
            )
            has_url = F.coalesce(F.col("url") != "", F.lit(False))
            self.quarantine.append(
                self.quarantine.unseen(dead_letters(decoded), MESSAGE_KEY)
            )
            self.changes_without_url.append(
                self.changes_without_url.unseen(changes.filter(~has_url), MESSAGE_KEY)
            )
            self.table.merge(self._winners(changes.filter(has_url)))

    def _winners(self, changes: DataFrame) -> DataFrame:
        latest_changes = first_per_group(
            changes, ["url"], [F.desc(name) for name in ("msg_ts", *POSITION)]
        )
        is_new = F.col("version_ts").isNull()
        action = F.when(is_new, "inserted").otherwise("updated")
        return (
            latest_changes.join(
                self.table.read().select("url", "version_ts"), "url", "left"
            )
            .filter(is_new | (F.col("msg_ts") >= F.col("version_ts")))
            .select(
                *ANALYZED_FIELDS,
                F.col("msg_ts").alias("version_ts"),
                action.alias("action")
            )
        )


def backfill_topics(
    warehouse: DataFrame,
    topic_labels: DataFrame,
    topic_terms: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update and return a copy of the warehouse in which topics outside the taxonomy are repaired.

    Repairs always start from ``old_topic``, the original model output, so the backfill is idempotent.
    """
    table = store.keyed_table("relabelled_articles", ["article_id"])
    source_articles = warehouse.withColumns(
        {"old_topic": F.col("topic"), "repair": F.lit("none")}
    )
    table.merge(table.storage.unseen(source_articles, ["article_id"]))
    table.merge(
        repair_topics(
            table.read(),
            topic_labels,
            build_topic_vocabulary(topic_terms, topic_labels),
            settings,
        )
    )
    return table.read()


def compact_warehouse(warehouse: DataFrame, store: Store) -> DataFrame:
    """Store and return a copy of the warehouse without the duplicates from repeated polls and replays."""
    return store.save_result("compacted_articles", deduplicate_articles(warehouse))


def build_revision_history(warehouse: DataFrame, store: Store) -> DataFrame:
    """Store and return the revision history for each URL."""
    return store.save_result("article_revisions", build_revisions(warehouse))
