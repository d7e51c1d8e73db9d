"""Run all four stages as a single job, from feed responses to the warehouse, without intermediate topics."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.cleaning import with_cleaned_fields
from newsloom.operators.feeds import ITEM_KEY, validate_items
from newsloom.operators.inference import ModelLabeller, get_unresolved_rejects
from newsloom.operators.replies import OK
from newsloom.operators.taxonomy import topic_names, with_in_taxonomy
from newsloom.operators.validation import accepted, rejected, validate
from newsloom.plans.ingest import REJECT_COLUMNS
from newsloom.plans.polls import filter_responses_by_polls, unfinished_polls
from newsloom.records import ANALYZED_FIELDS, PROCESSED_FIELDS, RAW_FIELDS
from newsloom.session import cached, spool
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.inputs import Inputs
from newsloom.sources.model_service import ModelClient, RecordedModel
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store
from newsloom.sources.tables import new_batch_label
from newsloom.sources.warehouse import (
    WAREHOUSE_TABLE,
    load_articles,
    require_same_origin_key,
)
from newsloom.streaming.runner import run_stream

JOB = "end_to_end"

# Articles that fail inference are quarantined with their cleaned fields, so retries do not need to reread the feed.
_FAILED_ARTICLE_COLUMNS = tuple(
    dict.fromkeys(("stage", *REJECT_COLUMNS, *PROCESSED_FIELDS))
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCounts:
    """Number of rows that passed each stage. ``quarantined`` also includes responses rejected in their entirety."""

    published: int
    processed: int
    loaded: int
    quarantined: int


class NewsFlow:
    """Pipeline that runs the ingest, process, analyze and load stages.

    Each stage's records are validated against the latest schema of that stage's topic. Every item is either loaded
    into the warehouse or quarantined with its stage and rejection reason. Any other failure raises an exception.
    """

    def __init__(
        self,
        registry: SchemaRegistry,
        topic_labels: DataFrame,
        client: ModelClient,
        store: Store,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.registry = registry
        self.topic_labels = topic_labels
        self.store = store
        self.settings = settings
        self.labeller = ModelLabeller(
            client, store, topic_names(topic_labels), settings
        )
        self.warehouse = store.table(WAREHOUSE_TABLE)
        self.quarantine = store.quarantine(JOB)

    @classmethod
    def recorded(
        cls, inputs: Inputs, store: Store, settings: Settings = DEFAULTS
    ) -> "NewsFlow":
        """Create a pipeline that replays recorded responses from ``inputs`` instead of calling a model."""
        client = RecordedModel(inputs.read("model_responses"))
        return cls(
            inputs.registry(), inputs.read("topic_labels"), client, store, settings
        )

    def run(self, responses: DataFrame) -> StageCounts:
        """Process items that are not yet loaded or quarantined and return the row counts per stage."""
        require_same_origin_key(self.warehouse, ITEM_KEY)
        label = new_batch_label()
        self._write(responses, label)
        return self._report(label)

    def run_stream(self, responses: DataFrame) -> None:
        """Process a stream of responses from the last checkpoint. Late-arriving responses are never dropped."""
        require_same_origin_key(self.warehouse, ITEM_KEY)
        run_stream(responses, self._write, self.store.progress(JOB), self.settings)

    def retry_quarantined(self) -> StageCounts:
        """Retry articles without a valid model response and return counts for those whose outcome changed.

        Articles are read only from the quarantine. Successful retries are loaded, and the rest stay quarantined
        with their latest rejection reason.
        """
        failed = (
            self.rejects()
            .filter(F.col("stage") == "analyze")
            .withColumnRenamed("reason", "old_reason")
        )
        label = new_batch_label()
        with cached(self._analyzed(spool(failed), label)) as analyzed:
            load_articles(self.warehouse, self._articles(analyzed), label)
            changed = analyzed.filter(F.col("reason") != F.col("old_reason"))
            self.quarantine.append(changed.select(*_FAILED_ARTICLE_COLUMNS), label)
        return self._report(label)

    def rejects(self) -> DataFrame:
        """Return the quarantined items, excluding those recovered by a retry."""
        return get_unresolved_rejects(
            self.quarantine, self.warehouse.read().select(*ITEM_KEY)
        )

    @contextmanager
    def stages(
        self, items: DataFrame, run_id: str
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Run validated feed items through the stages and yield ``(articles, rejects)`` for the caller to write."""
        settings = self.settings
        raw = self._checked(
            items.withColumn("stage", F.lit(None)),
            "ingest",
            settings.raw_topic,
            RAW_FIELDS,
        )
        processed = self._checked(
            with_cleaned_fields(raw),
            "process",
            settings.processed_topic,
            PROCESSED_FIELDS,
        )
        with cached(processed), cached(
            self._analyzed(accepted(processed), run_id)
        ) as analyzed:
            upstream_rejects = rejected(processed).select("stage", *REJECT_COLUMNS)
            analysis_rejects = rejected(analyzed).select(*_FAILED_ARTICLE_COLUMNS)
            yield self._articles(analyzed), upstream_rejects.unionByName(
                analysis_rejects, allowMissingColumns=True
            )

    def _analyzed(self, processed: DataFrame, run_id: str) -> DataFrame:
        labelled = self.labeller.with_labels(processed, run_id).withColumns(
            {"reason": F.nullif("outcome", F.lit(OK)), "original": F.col("failure")}
        )
        return self._checked(
            labelled, "analyze", self.settings.analyzed_topic, ANALYZED_FIELDS
        )

    def _articles(self, analyzed: DataFrame) -> DataFrame:
        articles = accepted(analyzed).selectExpr(
            "fetched_at AS ingest_ts", *ITEM_KEY, *ANALYZED_FIELDS
        )
        return with_in_taxonomy(articles, self.topic_labels)

    def _write(self, responses: DataFrame, label: str) -> None:
        """Process one batch of responses and write the results to the warehouse and quarantine.

        The batch label is also the inference run ID, so a failed model call applies only to this batch and its restart.
        """
        with unfinished_polls(
            responses, self.store, JOB, self.settings.item_limit, label
        ) as pending:
            items = validate_items(pending.responses, self.settings.item_limit)
            for sink in (self.warehouse, self.quarantine):
                items = sink.unseen(items, ITEM_KEY, label, within=pending.ids)
            with self.stages(items, label) as (articles, rejects):
                load_articles(self.warehouse, articles, label)
                self.quarantine.append(rejects, label)

    def _report(self, label: str) -> StageCounts:
        counts = _count_stages(
            self.warehouse.read_batch(label), self.quarantine.read_batch(label)
        )
        log.info("%s", counts)
        return counts

    def _checked(
        self, df: DataFrame, stage: str, topic: str, fields: Sequence[str]
    ) -> DataFrame:
        """Validate against the topic's latest schema and set ``stage`` on rows rejected since the previous stage."""
        validated = validate(df, self.registry.latest(topic).record, fields)
        return validated.withColumn(
            "stage", F.coalesce("stage", F.when(F.col("reason").isNotNull(), stage))
        )


def _count_stages(loaded: DataFrame, rejects: DataFrame) -> StageCounts:
    last_stage = F.col("stage")
    counts = (
        loaded.select(F.lit("load").alias("stage"))
        .unionByName(rejects.select("stage"))
        .agg(
            F.count_if(last_stage != "ingest").alias("published"),
            F.count_if(last_stage.isin("analyze", "load")).alias("processed"),
            F.count_if(last_stage == "load").alias("loaded"),
            F.count_if(last_stage != "load").alias("quarantined"),
        )
    )
    return StageCounts(**counts.first().asDict())
