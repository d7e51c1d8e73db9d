"""Tests for job outputs: quarantine tables, counts, and idempotent recovery from a failure at any write."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from newsloom.functions.avro_schema import SchemaError
from newsloom.operators.inference import REPLIES_TABLE, ModelLabeller
from newsloom.operators.validation import RejectedRowsError
from newsloom.plans import analyze, ingest, landed, load, maintenance, process, publish
from newsloom.plans.consume import Consumer
from newsloom.plans.end_to_end import NewsFlow, StageCounts
from newsloom.plans.scheduled import LEDGER_TABLE, ScheduledRuns
from newsloom.records import RAW_FIELDS
from newsloom.settings import DEFAULTS
from newsloom.sources.inputs import Inputs
from newsloom.sources.model_service import RecordedModel
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store
from newsloom.sources.warehouse import WAREHOUSE_TABLE, register_warehouse
from tests.support import plain_avro
from tests.support.frames import add_input_file, at, collect_sorted_rows, table
from tests.support.plain_avro import (
    ANALYZED_SCHEMA_V2,
    ANALYZED_SCHEMA_V1,
    RAW_SCHEMA_V1,
    PROCESSED_SCHEMA_V4,
    RAW_SCHEMA_V2,
    message,
    record_schema,
)
from tests.support.replies import make_model_call_row, reply
from tests.support.stops import stopped_at

# Synthetic feed responses and model replies.
FEED_ITEMS = [
    {"title": "t", "content": " good news "},
    {"title": "t", "content": "garbled"},
    3,
    {"title": "t"},
]
FEED_RESPONSES = [
    {"poll_id": 1, "fetched_at": at(minutes=29), "payload": json.dumps(FEED_ITEMS)},
    {"poll_id": 2, "fetched_at": at(minutes=30), "payload": "<html>"},
    {
        "poll_id": 3,
        "fetched_at": at(minutes=31),
        "payload": json.dumps(FEED_ITEMS[:1] * 2),
    },
]
MODEL_CALLS = [
    make_model_call_row("good news", reply("sport")),
    make_model_call_row("garbled", "{"),
]
EXPECTED_LOADED_KEYS = [(1, 0), (3, 0), (3, 1)]
EXPECTED_QUARANTINE_ROWS = [
    (1, 1, "analyze", "bad_response"),
    (1, 2, "ingest", "not_object"),
    (1, 3, "analyze", "no_response"),
    (2, -1, "ingest", "not_json"),
]


@pytest.fixture
def responses(spark):
    return table(spark, "feed_responses", FEED_RESPONSES)


@pytest.fixture
def client(spark):
    return RecordedModel(table(spark, "model_responses", MODEL_CALLS))


@pytest.fixture
def flow(spark, registry, client, store):
    return NewsFlow(
        registry, table(spark, "topic_labels", [{"topic": "sport"}]), client, store
    )


@pytest.fixture
def flow_in_outage(flow, client):
    return NewsFlow(
        flow.registry,
        flow.topic_labels,
        RecordedModel(client.calls.limit(0)),
        flow.store,
    )


def make_registry(spark, *versions):
    return SchemaRegistry.load(table(spark, "schema_versions", versions))


def assert_flow_is_complete(flow):
    assert (
        collect_sorted_rows(flow.warehouse.read(), "poll_id", "item_pos")
        == EXPECTED_LOADED_KEYS
    )
    assert (
        collect_sorted_rows(
            flow.quarantine.read(), "poll_id", "item_pos", "stage", "reason"
        )
        == EXPECTED_QUARANTINE_ROWS
    )


def test_ingest_does_not_publish_duplicates(responses, registry, store):
    with stopped_at(store.quarantine(ingest.JOB)):
        ingest.ingest(responses.filter("poll_id < 3"), registry, store)
    for _ in range(2):
        ingest.ingest(responses, registry, store)
    published = (
        store.log("news_raw")
        .read()
        .select("origin_poll_id", "origin_item_pos", "msg_key")
    )
    assert collect_sorted_rows(published) == [
        (1, 0, None),
        (1, 1, None),
        (1, 3, None),
        (3, 0, None),
        (3, 1, None),
    ]
    rejects = collect_sorted_rows(
        store.quarantine(ingest.JOB).read(), "reason", "original"
    )
    assert rejects == [("not_json", "<html>"), ("not_object", "3")]


def test_two_jobs_can_publish_to_the_same_topic(spark, responses, registry, store):
    for _ in range(2):
        ingest.ingest(responses, registry, store)
        publish.publish_raw(
            table(spark, "raw_articles", [{}, {"date": None}]), registry, store
        )
    assert (
        len(
            set(
                collect_sorted_rows(
                    store.log("news_raw").read(), "partition_no", "msg_offset"
                )
            )
        )
        == 6
    )
    assert collect_sorted_rows(
        store.quarantine("publish_news_raw").read(), "article_id", "reason"
    ) == [(2, "invalid_record")]


def test_strict_ingest_stores_only_valid_responses_or_raises(responses, store):
    with pytest.raises(RejectedRowsError):
        ingest.ingest_strictly(responses, store, fail_on_reject=True)
    assert not store.table(ingest.STRICT_ARTICLES_TABLE).exists()
    ingest.ingest_strictly(responses, store, replace(DEFAULTS, item_limit=1))
    assert collect_sorted_rows(
        store.table(ingest.STRICT_ARTICLES_TABLE).read(), "poll_id", "item_pos"
    ) == [(3, 0)]


def test_missing_subject_raises_schema_error(spark, responses, store):
    with pytest.raises(SchemaError, match="news_raw_value"):
        ingest.ingest(responses, make_registry(spark, PROCESSED_SCHEMA_V4), store)


def test_processing_fills_or_rejects_nulls_from_nullable_schema(spark):
    types = dict.fromkeys(RAW_FIELDS, ["null", "string"])
    nullable_version = plain_avro.make_schema_version(
        "news_raw", 3, 9, record_schema(" ".join(RAW_FIELDS), types)
    )
    rows = [
        message(nullable_version, title=None, content=None, source=None),
        message(nullable_version, url=None),
        message(nullable_version, date=None),
    ]
    records = process.processed_records(
        table(spark, "topic_messages", rows),
        make_registry(spark, nullable_version, PROCESSED_SCHEMA_V4),
    )
    assert collect_sorted_rows(
        records, "msg_offset", "title", "word_count", "source", "reason"
    ) == [
        (1, "Untitled", 2, "Unknown", None),
        (2, "title", 1, "source", "invalid_record"),
        (3, "title", 1, "source", "invalid_record"),
    ]


@pytest.mark.parametrize("streaming", [False, True])
def test_processing_routes_each_message_exactly_once(
    spark, registry, store, tmp_path, streaming
):
    inputs = Inputs(spark, str(tmp_path))
    job, read = (
        (process.process_stream, inputs.stream)
        if streaming
        else (process.process, inputs.read)
    )
    add_input_file(
        tmp_path,
        "topic_messages",
        [message(RAW_SCHEMA_V2), message(RAW_SCHEMA_V2, msg_value=b"{}")],
    )
    with stopped_at(store.quarantine(process.JOB)):
        job(read("topic_messages"), registry, store)
    add_input_file(tmp_path, "topic_messages", [message(RAW_SCHEMA_V1, msg_offset=3)])
    for _ in range(2):
        job(read("topic_messages"), registry, store)
    assert collect_sorted_rows(
        store.log("news_processed").read(), "origin_msg_offset"
    ) == [(1,), (3,)]
    dead_letters = collect_sorted_rows(
        store.quarantine(process.JOB).read(), "msg_offset", "reason", "msg_value"
    )
    assert dead_letters == [(2, "too_short", b"{}")]


@pytest.mark.parametrize("streaming", [False, True])
def test_topics_with_same_offsets_do_not_collide_in_shared_store(
    spark, store, tmp_path, streaming
):
    other_version = plain_avro.make_schema_version(
        "other_raw", 1, 99, record_schema(" ".join(RAW_FIELDS))
    )
    inputs = Inputs(spark, str(tmp_path))
    registry = make_registry(spark, RAW_SCHEMA_V2, other_version, PROCESSED_SCHEMA_V4)
    job, read = (
        (process.process_stream, inputs.stream)
        if streaming
        else (process.process, inputs.read)
    )
    for version in (RAW_SCHEMA_V2, other_version):
        add_input_file(
            tmp_path,
            "topic_messages",
            [message(version), message(version, msg_value=None)],
        )
    for topic in ["news_raw", "other_raw"] * 2:
        job(read("topic_messages"), registry, store, replace(DEFAULTS, raw_topic=topic))
    published = collect_sorted_rows(
        store.log("news_processed").read(), "origin_topic_name", "origin_msg_offset"
    )
    assert published == [("news_raw", 1), ("other_raw", 1)]
    dead_letters = collect_sorted_rows(
        store.quarantine(process.JOB).read(), "topic_name", "msg_offset"
    )
    assert dead_letters == [("news_raw", 2), ("other_raw", 2)]


def test_messages_without_model_response_can_be_retried(
    spark, registry, client, store, tmp_path
):
    contents = ["good news", "garbled", "never answered"]
    add_input_file(
        tmp_path,
        "topic_messages",
        [message(PROCESSED_SCHEMA_V4, content=content) for content in contents],
    )
    messages = Inputs(spark, str(tmp_path)).stream("topic_messages")
    analyze.analyze(
        messages, registry, ModelLabeller(RecordedModel(client.calls.limit(0)), store)
    )
    assert [
        analyze.retry_quarantined(registry, ModelLabeller(client, store))
        for _ in range(2)
    ] == [3, 2]
    assert collect_sorted_rows(
        store.log("news_analyzed").read(), "origin_msg_offset"
    ) == [(1,)]
    assert collect_sorted_rows(analyze.rejects(store), "msg_offset", "reason") == [
        (2, "bad_response"),
        (3, "no_response"),
    ]


def test_analysis_resumes_and_counts_pending_messages(
    spark, registry, client, store, tmp_path
):
    def run_analysis():
        messages = Inputs(spark, str(tmp_path)).stream("topic_messages")
        return analyze.analyze(messages, registry, ModelLabeller(client, store))

    rows = [
        message(PROCESSED_SCHEMA_V4, content="good news"),
        message(PROCESSED_SCHEMA_V4, content="garbled"),
        message(PROCESSED_SCHEMA_V4, msg_value=None),
    ]
    add_input_file(tmp_path, "topic_messages", rows)
    with stopped_at(store.log("news_analyzed").table, after_commit=True):
        run_analysis()
    assert [run_analysis(), run_analysis()] == [2, 0]
    assert collect_sorted_rows(
        store.log("news_analyzed").read(), "origin_msg_offset"
    ) == [(1,)]
    dead_letters = collect_sorted_rows(
        store.quarantine(analyze.JOB).read(), "reason", "msg_value"
    )
    assert dead_letters == [
        ("bad_response", rows[1]["msg_value"]),
        ("null_value", None),
    ]
    assert store.table(REPLIES_TABLE).read().count() == 2


def test_loading_evolves_schema_when_record_has_new_field(
    spark, registry, store, tmp_path
):
    inputs = Inputs(spark, str(tmp_path))
    warehouse = store.table(WAREHOUSE_TABLE)
    add_input_file(tmp_path, "topic_messages", [message(ANALYZED_SCHEMA_V1)])
    load.load(inputs.stream("topic_messages"), registry, store)
    assert "entities" not in warehouse.read().columns

    add_input_file(
        tmp_path, "topic_messages", [message(ANALYZED_SCHEMA_V2, msg_offset=2)]
    )
    with stopped_at(warehouse, after_commit=True):
        load.load(inputs.stream("topic_messages"), registry, store)
    load.load(inputs.stream("topic_messages"), registry, store)
    register_warehouse(warehouse)
    assert collect_sorted_rows(
        spark.sql("SELECT msg_offset, entities FROM warehouse_articles")
    ) == [(1, None), (2, [])]


def test_end_to_end_flow_loads_or_quarantines_every_item(flow, responses):
    assert flow.run(responses) == StageCounts(
        published=5, processed=5, loaded=3, quarantined=4
    )
    assert flow.run(responses) == StageCounts(
        published=0, processed=0, loaded=0, quarantined=0
    )
    assert_flow_is_complete(flow)


def test_later_poll_calls_model_again_and_retry_recovers_from_outage(
    flow, flow_in_outage, responses
):
    flow_in_outage.run(responses.filter("poll_id = 1"))
    flow.run(responses)
    assert (
        collect_sorted_rows(flow.warehouse.read(), "poll_id", "item_pos")
        == EXPECTED_LOADED_KEYS[1:]
    )

    with stopped_at(flow.quarantine):
        flow.retry_quarantined()
    assert flow.retry_quarantined() == StageCounts(
        published=1, processed=1, loaded=0, quarantined=1
    )
    assert (
        collect_sorted_rows(flow.warehouse.read(), "poll_id", "item_pos")
        == EXPECTED_LOADED_KEYS
    )
    assert (
        collect_sorted_rows(flow.rejects(), "poll_id", "item_pos", "stage", "reason")
        == EXPECTED_QUARANTINE_ROWS
    )


def test_retry_replaces_invalid_replies_without_relabelling_loaded_articles(
    spark, flow, responses
):
    flow.run(responses)
    valid_calls = table(
        spark,
        "model_responses",
        [
            make_model_call_row(text, reply("health"))
            for text in ("good news", "garbled")
        ],
    )
    retry_flow = NewsFlow(
        flow.registry, flow.topic_labels, RecordedModel(valid_calls), flow.store
    )
    with stopped_at(retry_flow.warehouse, after_commit=True):
        retry_flow.retry_quarantined()
    assert retry_flow.retry_quarantined() == StageCounts(
        published=0, processed=0, loaded=0, quarantined=0
    )
    loaded = collect_sorted_rows(
        retry_flow.warehouse.read(), "poll_id", "item_pos", "content", "topic"
    )
    assert loaded == sorted(
        [
            (1, 1, "garbled", "health"),
            *((*key, "good news", "sport") for key in EXPECTED_LOADED_KEYS),
        ]
    )
    assert (
        collect_sorted_rows(
            retry_flow.rejects(), "poll_id", "item_pos", "stage", "reason"
        )
        == EXPECTED_QUARANTINE_ROWS[1:]
    )


def test_failed_model_call_affects_only_its_scheduled_run(
    flow, flow_in_outage, responses
):
    ScheduledRuns(flow_in_outage).run(responses, last=at())
    runs = ScheduledRuns(flow)
    runs.run(responses, first=at(minutes=30))
    assert (
        collect_sorted_rows(runs.articles(), "poll_id", "item_pos")
        == EXPECTED_LOADED_KEYS[1:]
    )

    ledger_before = collect_sorted_rows(runs.ledger())
    runs.run(responses)
    assert collect_sorted_rows(runs.ledger()) == ledger_before

    runs.run(responses, retry_failed_calls=True)
    assert (
        collect_sorted_rows(runs.articles(), "poll_id", "item_pos")
        == EXPECTED_LOADED_KEYS
    )
    assert (
        collect_sorted_rows(runs.rejects(), "poll_id", "item_pos", "stage", "reason")
        == EXPECTED_QUARANTINE_ROWS
    )


def test_ingest_backfills_after_late_responses_and_increased_item_limit(
    responses, registry, store
):
    ingest.ingest(
        responses.filter("poll_id = 3"),
        registry,
        store,
        replace(DEFAULTS, item_limit=1),
    )
    ingest.ingest(responses, registry, store)
    published = collect_sorted_rows(
        store.log("news_raw").read(), "origin_poll_id", "origin_item_pos"
    )
    assert published == [(1, 0), (1, 1), (1, 3), (3, 0), (3, 1)]


def test_streaming_flow_resumes_from_batch_run(spark, flow, responses, tmp_path):
    flow.run(responses.filter("poll_id = 1"))
    add_input_file(tmp_path, "feed_responses", FEED_RESPONSES)
    flow.run_stream(Inputs(spark, str(tmp_path)).stream("feed_responses"))
    assert_flow_is_complete(flow)


def test_end_to_end_flow_can_be_rerun_after_failure(flow, responses):
    with stopped_at(flow.quarantine):
        flow.run(responses)
    flow.run(responses)
    assert_flow_is_complete(flow)


def test_streaming_flow_can_be_restarted_after_failure(spark, flow, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    add_input_file(tmp_path, "feed_responses", FEED_RESPONSES[:1])
    with stopped_at(flow.quarantine):
        flow.run_stream(inputs.stream("feed_responses"))
    add_input_file(tmp_path, "feed_responses", FEED_RESPONSES[1:])
    for _ in range(2):
        flow.run_stream(inputs.stream("feed_responses"))
    assert_flow_is_complete(flow)


def test_reprocessing_scheduled_run_overwrites_only_that_run(flow, responses, store):
    runs = ScheduledRuns(flow)
    runs.run(responses.filter("poll_id < 3"))
    first_run = (at(), 1, 1, 3, 1, 2, 2)
    assert collect_sorted_rows(runs.ledger()) == [
        first_run,
        (at(minutes=30), 1, 1, 0, 0, 0, 0),
    ]

    with stopped_at(store.table(LEDGER_TABLE)):
        runs.run(responses)
    assert (
        collect_sorted_rows(runs.articles(), "poll_id", "item_pos")
        == EXPECTED_LOADED_KEYS[:1]
    )

    runs.run(responses, first=at(minutes=45), last=at(minutes=45))
    assert collect_sorted_rows(runs.ledger()) == [
        first_run,
        (at(minutes=30), 2, 1, 2, 2, 0, 4),
    ]
    assert (
        collect_sorted_rows(runs.articles(), "poll_id", "item_pos")
        == EXPECTED_LOADED_KEYS
    )
    assert (
        collect_sorted_rows(runs.rejects(), "poll_id", "item_pos", "stage", "reason")
        == EXPECTED_QUARANTINE_ROWS
    )


def test_consumer_delivers_messages_exactly_once(spark, store):
    messages = table(
        spark,
        "topic_messages",
        [{"topic_name": "t", "partition_no": n % 2} for n in range(6)],
    )
    offset_commits = [
        {
            "group_name": "g",
            "topic_name": "t",
            "next_offset": 3,
            "committed_at": at(days=36500),
        }
    ]
    consumer = Consumer(
        "g", "t", table(spark, "consumer_offsets", offset_commits), store
    )
    with stopped_at(consumer.offsets):
        consumer.poll(messages.filter("msg_offset < 5"))
    assert collect_sorted_rows(consumer.poll(messages), "msg_offset") == [(5,), (6,)]
    assert consumer.poll(messages).isEmpty()
    assert collect_sorted_rows(consumer.output.read(), "msg_offset") == [
        (offset,) for offset in range(2, 7)
    ]


def test_migration_preserves_current_messages_and_rejects_missing_required_fields(
    spark, store
):
    oldest_version = plain_avro.make_schema_version(
        "news_raw", 0, 7, record_schema("title url")
    )
    registry = make_registry(spark, oldest_version, RAW_SCHEMA_V1, RAW_SCHEMA_V2)
    log = publish.migrate_topics(
        table(
            spark,
            "topic_messages",
            map(message, (oldest_version, RAW_SCHEMA_V1, RAW_SCHEMA_V2)),
        ),
        registry,
        store,
    )
    expected = [
        (2, message(RAW_SCHEMA_V2, image="")["msg_value"]),
        (3, message(RAW_SCHEMA_V2)["msg_value"]),
    ]
    assert collect_sorted_rows(log, "msg_offset", "msg_value") == expected
    dead_letters = collect_sorted_rows(
        store.quarantine(publish.MIGRATE_JOB).read(), "reason", "msg_value"
    )
    assert dead_letters == [("invalid_record", message(oldest_version)["msg_value"])]

    rerun_log = publish.migrate_topics(log, registry, Store(spark, store.path("again")))
    assert (
        collect_sorted_rows(
            rerun_log.filter("old_schema_id = new_schema_id"), "msg_offset", "msg_value"
        )
        == expected
    )


def test_upsert_is_idempotent_after_failure(spark, registry, store):
    warehouse = table(
        spark,
        "warehouse_articles",
        [{"url": url, "title": "stored"} for url in ("a", "b", "")],
    )
    changes = [
        message(ANALYZED_SCHEMA_V2, url="a", title="stale", msg_ts=at(seconds=-1)),
        message(ANALYZED_SCHEMA_V1, url="b", title="edited"),
        message(ANALYZED_SCHEMA_V2, url="c", title="new"),
        message(ANALYZED_SCHEMA_V2, url=""),
        message(ANALYZED_SCHEMA_V2, msg_value=None),
    ]
    current = maintenance.CurrentArticles(store)

    def run_upsert():
        current.start_from(warehouse)
        current.merge_topic(table(spark, "topic_messages", changes), registry)

    with stopped_at(current.changes_without_url, after_commit=True):
        run_upsert()
    for _ in range(2):
        run_upsert()
        expected = [("a", "stored", []), ("b", "edited", None), ("c", "new", [])]
        assert (
            collect_sorted_rows(current.table.read(), "url", "title", "entities")
            == expected
        )
    reject_tables = (
        current.articles_without_url,
        current.changes_without_url,
        current.quarantine,
    )
    assert [reject_table.read().count() for reject_table in reject_tables] == [1, 1, 1]


def test_topic_backfill_is_idempotent(spark, store):
    warehouse = table(
        spark,
        "warehouse_articles",
        [{"topic": "sport"}, {"topic": "Sport!"}, {"content": "goal"}, {}],
    )
    lookup_tables = (
        table(spark, "topic_labels", [{"topic": "sport"}]),
        table(spark, "topic_terms", [{"term": "goal"}]),
    )
    first, second = (
        maintenance.backfill_topics(warehouse, *lookup_tables, store) for _ in range(2)
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second, *first.columns)
    repairs = [
        repair for _, repair in collect_sorted_rows(first, "article_id", "repair")
    ]
    assert repairs == ["none", "spelling", "dictionary", "unclassified"]
    without_topic = warehouse.drop("topic")
    assert collect_sorted_rows(first, *without_topic.columns) == collect_sorted_rows(
        without_topic
    )


def test_landed_articles_are_routed_to_exactly_one_output(spark, store):
    articles = table(
        spark,
        "raw_articles",
        [{"title": " t "}, {"title": None}, {"date": None}, {"url": None}],
    )
    with pytest.raises(RejectedRowsError):
        landed.split_landed(articles, store, strict=True)
    with stopped_at(store.quarantine(landed.CHECK_JOB)):
        landed.split_landed(articles, store)
    outcomes = Counter(
        outcome
        for (outcome,) in collect_sorted_rows(
            landed.split_landed(articles, store), "outcome"
        )
    )
    assert outcomes == dict.fromkeys(["valid", "repaired", "rejected", "dropped"], 1)
    assert collect_sorted_rows(store.table(landed.CLEANED_TABLE).read(), "title") == [
        ("Untitled",),
        ("t",),
    ]
