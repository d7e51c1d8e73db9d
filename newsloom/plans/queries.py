"""Queries that run each job on a directory of input tables, using a scratch store, and return its output.

The feed service and the model are replaced by recorded responses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import framing
from newsloom.functions.times import utc_date
from newsloom.operators.cleaning import clean
from newsloom.operators.feeds import ITEM_KEY
from newsloom.operators.inference import ModelLabeller
from newsloom.operators.messages import decode_to_latest_schema
from newsloom.operators.ranking import first_per_group
from newsloom.operators.taxonomy import topic_names
from newsloom.plans import (
    analyze,
    fetch,
    ingest,
    landed,
    load,
    maintenance,
    process,
    publish,
)
from newsloom.plans.consume import Consumer
from newsloom.plans.end_to_end import NewsFlow
from newsloom.plans.named_warehouse import NamedWarehouse, repartition_by_run
from newsloom.plans.scheduled import ScheduledRuns
from newsloom.records import ANALYZED_FIELDS, PROCESSED_FIELDS, RAW_FIELDS
from newsloom.reports.quality import control_totals, stage_outcomes
from newsloom.reports.upkeep import daily_compaction_summary, retry_outcomes
from newsloom.settings import DEFAULTS
from newsloom.sources.daily import DailyTable
from newsloom.sources.feed_service import LoggedFeeds, RecordedFeeds
from newsloom.sources.inputs import Inputs
from newsloom.sources.json_arrays import read_json_arrays, write_json_arrays
from newsloom.sources.message_log import (
    MESSAGE_KEY,
    POSITION,
    MessageLog,
    origin_columns,
)
from newsloom.sources.model_service import RecordedModel
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store
from newsloom.sources.tables import new_batch_label
from newsloom.sources.warehouse import WAREHOUSE_TABLE, with_all_fields


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each feed in the manifest once, using its latest recorded response."""
    inputs = Inputs(spark, data_dir)
    service = RecordedFeeds(inputs.read("feed_responses"))
    return fetch.fetch_feeds(
        inputs.read("feed_manifest"), service, Store.scratch(spark)
    ).drop("attempts", "error")


def fetch_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged polls of the manifest's feeds, also retrying non-JSON responses, and return valid payloads."""
    inputs = Inputs(spark, data_dir)
    service = LoggedFeeds(inputs.read("fetch_attempts"), inputs.read("feed_responses"))
    responses = fetch.fetch_feeds(
        inputs.read("feed_manifest"), service, Store.scratch(spark)
    )
    return responses.select(
        "source", "poll_id", "attempts", "bad_bodies", "outcome", "payload"
    )


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded responses and return the published articles, decoded from the raw topic."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    registry = inputs.registry()
    ingest.ingest(inputs.read("feed_responses", spread=True), registry, store)
    return _read_published_records(
        store.log(DEFAULTS.raw_topic), registry, ITEM_KEY
    ).select(*ITEM_KEY, *RAW_FIELDS)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected response and item with its rejection reason."""
    responses = Inputs(spark, data_dir).read("feed_responses", spread=True)
    return ingest.quarantine_bad_items(responses, Store.scratch(spark)).select(
        *ITEM_KEY, "source", "reason"
    )


def feed_strict_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome in strict mode, where one invalid item fails the whole response."""
    return ingest.ingest_strictly(
        Inputs(spark, data_dir).read("feed_responses", spread=True),
        Store.scratch(spark),
    )


def process_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed fields and encoded bytes for each valid raw message, keyed by its position."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    registry = inputs.registry()
    process.process(inputs.read("topic_messages"), registry, store)
    published = _read_published_records(
        store.log(DEFAULTS.processed_topic), registry, POSITION
    )
    return published.select(
        *POSITION, *PROCESSED_FIELDS, F.hex("msg_value").alias("value_hex")
    )


def analyze_processed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyzed record for each processed message with a valid model response, keyed by its position."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    registry = inputs.registry()
    topics = topic_names(inputs.read("topic_labels"))
    labeller = ModelLabeller(
        RecordedModel(inputs.read("model_responses")), store, topics
    )
    analyze.analyze(inputs.stream("topic_messages"), registry, labeller)
    return _read_published_records(
        store.log(DEFAULTS.analyzed_topic), registry, POSITION
    ).select(*POSITION, *ANALYZED_FIELDS)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analyzed topic into a new warehouse table and return its rows."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    load.load(inputs.stream("topic_messages"), inputs.registry(), store)
    return with_all_fields(store.table(WAREHOUSE_TABLE).read()).select(
        *POSITION, *ANALYZED_FIELDS
    )


def news_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, process, analyze and load all recorded responses, and return the new warehouse table."""
    inputs = Inputs(spark, data_dir)
    flow = NewsFlow.recorded(inputs, Store.scratch(spark))
    flow.run(inputs.read("feed_responses", spread=True))
    return flow.warehouse.read().select(*ITEM_KEY, *ANALYZED_FIELDS, "in_taxonomy")


def news_retry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with each prompt's first logged call, retry failures with its last response, and return article outcomes."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    flow = NewsFlow.recorded(inputs, store)
    first_call_model = RecordedModel(
        first_per_group(inputs.read("model_responses"), ["prompt_sha256"], ["call_id"])
    )
    NewsFlow(flow.registry, flow.topic_labels, first_call_model, store).run(
        inputs.read("feed_responses", spread=True)
    )
    flow.retry_quarantined()
    return retry_outcomes(
        flow.warehouse.read(), flow.rejects(), flow.quarantine.history()
    )


def audit_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and count each source's loaded and rejected items by stage and reason."""
    inputs = Inputs(spark, data_dir)
    flow = NewsFlow.recorded(inputs, Store.scratch(spark))
    flow.run(inputs.read("feed_responses", spread=True))
    return stage_outcomes(flow.warehouse.read(), flow.quarantine.read())


def news_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all runs, rerun the latest in case it was incomplete, and return the run ledger."""
    inputs = Inputs(spark, data_dir)
    runs = ScheduledRuns(NewsFlow.recorded(inputs, Store.scratch(spark)))
    runs.run(inputs.read("feed_responses", spread=True))
    latest = runs.latest_run()
    runs.run(inputs.read("feed_responses"), first=latest, last=latest)
    return runs.ledger()


def analyze_with_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label landed articles using the term tables instead of a model, and return the new warehouse table."""
    inputs = Inputs(spark, data_dir)
    term_tables = (
        inputs.read(name) for name in ("topic_labels", "topic_terms", "name_terms")
    )
    loaded = landed.label_offline(
        inputs.read("raw_articles", spread=True), *term_tables, Store.scratch(spark)
    )
    return loaded.select("article_id", *ANALYZED_FIELDS)


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed article's missing required fields and whether cleaning can fill them."""
    return landed.split_landed(
        Inputs(spark, data_dir).read("raw_articles"), Store.scratch(spark)
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed articles that have all six fields to the raw topic and return the encoded messages."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    publish.publish_raw(inputs.read("raw_articles"), inputs.registry(), store)
    return _message_bytes(store.log(DEFAULTS.raw_topic))


def message_encode_analyzed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the warehouse to the analyzed topic and return the encoded message for each article."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    publish.replay_warehouse(
        inputs.read("warehouse_articles", spread=True), inputs.registry(), store
    )
    return _message_bytes(store.log(DEFAULTS.analyzed_topic))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid messages from all topics with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    dead_letters = publish.collect_dead_letters(
        inputs.read("topic_messages"), inputs.registry(), Store.scratch(spark)
    )
    return dead_letters.select(
        *MESSAGE_KEY, "reason", "schema_id", F.length("msg_value").alias("value_bytes")
    )


def message_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate messages to their topic's latest schema version and return those that were on an older one."""
    inputs = Inputs(spark, data_dir)
    log = publish.migrate_topics(
        inputs.read("topic_messages"), inputs.registry(), Store.scratch(spark)
    )
    return log.filter(F.col("old_schema_id") != F.col("new_schema_id")).select(
        *MESSAGE_KEY,
        "msg_ts",
        "old_schema_id",
        "new_schema_id",
        F.hex("msg_value").alias("value_hex"),
    )


def topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the analysis consumer group from its committed offsets and return the processed messages it reads."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    consumer = Consumer(
        DEFAULTS.consumer_group,
        DEFAULTS.processed_topic,
        inputs.read("consumer_offsets"),
        store,
    )
    messages = consumer.poll(inputs.read("topic_messages"))
    return messages.select(*POSITION, "msg_ts", F.hex("msg_value").alias("value_hex"))


def warehouse_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append analyzed articles to a table of processed ones, evolving its schema. Older rows get null labels."""
    inputs = Inputs(spark, data_dir)
    table = Store.scratch(spark).table("articles_by_stage")
    table.append(
        clean(inputs.read("raw_articles")).select(
            F.lit("processed").alias("stage"), "*"
        )
    )
    table.append(
        inputs.read("warehouse_articles").select(F.lit("analyzed").alias("stage"), "*")
    )
    return table.read()


def warehouse_sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a named table after loading rows that predate ``entities``, then later rows, then the topic twice."""
    inputs = Inputs(spark, data_dir)
    warehouse = NamedWarehouse(f"articles_{new_batch_label()}", Store.scratch(spark))
    history = inputs.read("warehouse_articles")
    registry = inputs.registry()
    warehouse.load_history(history.filter(F.col("entities").isNull()).drop("entities"))
    warehouse.load_history(history.filter(F.col("entities").isNotNull()))
    for _ in range(2):
        warehouse.load_topic(inputs.read("topic_messages"), registry)
    columns = ", ".join(("article_id", *POSITION, "ingest_ts", "day", *ANALYZED_FIELDS))
    return spark.sql(f"SELECT {columns} FROM {warehouse.name}")


def warehouse_merge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the files written by half-hourly loads and return daily control totals and file counts."""
    table = DailyTable(Store.scratch(spark).table(WAREHOUSE_TABLE), "day")
    articles = repartition_by_run(Inputs(spark, data_dir).read("warehouse_articles"))
    table.append(articles.withColumn("day", utc_date("ingest_ts")))
    file_counts_before = table.file_counts()
    table.merge_files()
    return daily_compaction_summary(
        table.read(), file_counts_before, table.file_counts()
    )


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the analyzed topic into the warehouse's current articles and return the current version of each URL."""
    inputs = Inputs(spark, data_dir)
    current = maintenance.CurrentArticles(Store.scratch(spark))
    current.start_from(inputs.read("warehouse_articles"))
    current.merge_topic(inputs.read("topic_messages"), inputs.registry())
    return current.table.read()


def warehouse_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the warehouse, keeping the first row of each set of duplicates."""
    return maintenance.compact_warehouse(
        Inputs(spark, data_dir).read("warehouse_articles"), Store.scratch(spark)
    )


def warehouse_relabel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair topics that are outside the taxonomy and return each loaded article's old and new topic."""
    inputs = Inputs(spark, data_dir)
    tables = (
        inputs.read(name)
        for name in ("warehouse_articles", "topic_labels", "topic_terms")
    )
    repaired = maintenance.backfill_topics(*tables, Store.scratch(spark))
    return repaired.select("article_id", "old_topic", "topic", "repair")


def warehouse_json_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as JSON arrays, read it back, and return control totals per day and source."""
    path = Store.scratch(spark).path("exchange")
    write_json_arrays(Inputs(spark, data_dir).read("warehouse_articles"), path)
    return control_totals(read_json_arrays(spark, path))


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each URL with its validity period."""
    warehouse = Inputs(spark, data_dir).read("warehouse_articles")
    return maintenance.build_revision_history(warehouse, Store.scratch(spark))


def _read_published_records(
    log: MessageLog, registry: SchemaRegistry, origin: Sequence[str]
) -> DataFrame:
    return decode_to_latest_schema(log.read(), registry, log.topic).select(
        *origin_columns(origin), "record.*", "msg_value"
    )


def _message_bytes(log: MessageLog) -> DataFrame:
    article_id = origin_columns(publish.ARTICLE_KEY)
    return log.read().select(
        *article_id,
        framing.schema_id().alias("schema_id"),
        F.hex("msg_value").alias("value_hex"),
    )
