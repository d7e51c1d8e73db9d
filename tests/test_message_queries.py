"""Tests that compare the message encoding and decoding queries with a pure-Python reference implementation."""

import hashlib
import json
from functools import cache

import pytest

from newsloom.definitions import load_duckdb_sql
from newsloom.operators import queries as steps
from newsloom.plans import queries as jobs
from newsloom.records import ANALYZED_FIELDS, LABEL_FIELDS, PROCESSED_FIELDS, RAW_FIELDS
from newsloom.reports.queries import audit_load_reconcile
from newsloom.streaming.queries import stream_process_topic
from tests.support import plain_avro
from tests.support.frames import assert_same_rows, read_rows, run_sql


class DecodedTopics:
    """All topic messages, each with its ``writer`` schema version and ``record``, or a ``reason`` if invalid."""

    def __init__(self, data_dir):
        self.versions = sorted(
            read_rows(data_dir, "schema_versions"),
            key=lambda version: version["version_no"],
        )
        self.messages = [
            row | self._inspect(row) for row in read_rows(data_dir, "topic_messages")
        ]

    def of(self, topic):
        return [msg for msg in self.messages if msg["topic_name"] == topic]

    def sound(self, topic):
        return [msg for msg in self.of(topic) if "record" in msg]

    def latest(self, topic):
        return [
            version
            for version in self.versions
            if version["subject"] == f"{topic}_value"
        ][-1]

    def fitted(self, message):
        fields = json.loads(self.latest(message["topic_name"])["schema_json"])["fields"]
        return {
            field["name"]: message["record"].get(field["name"], field.get("default"))
            for field in fields
        }

    def processed(self, message):
        record = {
            name: value.strip(" ") for name, value in self.fitted(message).items()
        }
        return record | {
            "word_count": len(record["content"].split(" ")),
            "processed": True,
        }

    def hex(self, topic, record):
        return (
            plain_avro.encode_framed_message(self.latest(topic), record).hex().upper()
        )

    def _inspect(self, row):
        value = row["msg_value"]
        if value is None or len(value) < 5 or value[0]:
            return {
                "reason": (
                    "null_value"
                    if value is None
                    else "too_short" if len(value) < 5 else "bad_magic"
                )
            }
        header = {"schema_id": int.from_bytes(value[1:5], "big", signed=True)}
        subject_versions = {
            version["schema_id"]: version
            for version in self.versions
            if version["subject"] == row["topic_name"] + "_value"
        }
        writer = subject_versions.get(header["schema_id"])
        if not writer or "fields" not in (schema := json.loads(writer["schema_json"])):
            return header | {"reason": "unknown_schema"}
        record = plain_avro.decode(schema, value[5:])
        return header | (
            {"writer": writer, "record": record} if record else {"reason": "bad_body"}
        )


read_topics = cache(DecodedTopics)


@pytest.fixture
def topics(data_dir):
    return read_topics(data_dir)


def position(message):
    return message["partition_no"], message["msg_offset"]


def values(record, fields):
    return tuple(record.get(name) for name in fields)


def test_dead_letters(spark, data_dir, topics):
    expected = [
        (msg["topic_name"], *position(msg), msg["reason"], msg.get("schema_id"), size)
        for msg in topics.messages
        if "reason" in msg
        for size in [None if msg["msg_value"] is None else len(msg["msg_value"])]
    ]
    assert_same_rows(jobs.message_rejects(spark, data_dir), expected)


def test_permissive_decoding(spark, data_dir, topics):
    schema = json.loads(topics.latest("news_raw")["schema_json"])
    expected = []
    for msg in topics.of("news_raw"):
        record = plain_avro.decode(
            schema, (msg["msg_value"] or b"")[5:], allow_trailing=True
        )
        expected.append(
            (*position(msg), record is not None, *values(record or {}, RAW_FIELDS))
        )
    assert_same_rows(steps.message_decode_permissive(spark, data_dir), expected)


def test_schema_resolution(spark, data_dir, topics):
    expected = [
        (
            *position(msg),
            msg["msg_ts"],
            msg["writer"]["version_no"],
            *values(topics.fitted(msg), PROCESSED_FIELDS),
        )
        for msg in topics.sound("news_processed")
    ]
    assert_same_rows(steps.message_schema_resolve(spark, data_dir), expected)


def test_migration(spark, data_dir, topics):
    expected = [
        (
            topic,
            *position(msg),
            msg["msg_ts"],
            msg["schema_id"],
            new_id,
            topics.hex(topic, topics.fitted(msg)),
        )
        for topic in ("news_raw", "news_processed", "news_analyzed")
        for msg in topics.sound(topic)
        if msg["schema_id"] != (new_id := topics.latest(topic)["schema_id"])
    ]
    assert_same_rows(jobs.message_migrate(spark, data_dir), expected)


def test_processing(spark, data_dir, topics):
    records = {position(msg): topics.processed(msg) for msg in topics.sound("news_raw")}
    expected = [
        (
            *msg_position,
            *values(record, PROCESSED_FIELDS),
            topics.hex("news_processed", record),
        )
        for msg_position, record in records.items()
    ]
    assert_same_rows(jobs.process_raw_topic(spark, data_dir), expected)


def test_incremental_processing(spark, data_dir, topics):
    expected = [
        (
            (*position(msg), msg["reason"], None)
            if "reason" in msg
            else (
                *position(msg),
                "processed",
                topics.hex("news_processed", topics.processed(msg)),
            )
        )
        for msg in topics.of("news_raw")
    ]
    assert_same_rows(stream_process_topic(spark, data_dir), expected)


def test_analysis(spark, data_dir, topics):
    parsed = {
        row["call_id"]: row
        for row in run_sql(
            data_dir, load_duckdb_sql(steps.enrich_parse_response)
        ).to_pylist()
    }
    calls = sorted(
        read_rows(data_dir, "model_responses"), key=lambda call: call["call_id"]
    )
    replies = {
        call["prompt_sha256"]: parsed[call["call_id"]]
        for call in calls
        if call["response"] is not None
    }
    expected = []
    for msg in topics.sound("news_processed"):
        record = topics.fitted(msg)
        reply = replies.get(
            hashlib.sha256(record["content"][:6000].encode()).hexdigest()
        )
        if reply and reply["outcome"] == "ok":
            expected.append(
                (
                    *position(msg),
                    *values(record, PROCESSED_FIELDS),
                    *values(reply, LABEL_FIELDS),
                )
            )
    assert_same_rows(jobs.analyze_processed_topic(spark, data_dir), expected)


def test_loading(spark, data_dir, topics):
    expected = [
        (*position(msg), *values(msg["record"], ANALYZED_FIELDS))
        for msg in topics.sound("news_analyzed")
    ]
    assert_same_rows(jobs.load_warehouse(spark, data_dir), expected)


def test_warehouse_sql_table_contains_history_and_messages(spark, data_dir, topics):
    def make_expected_row(key, timestamp, record):
        return (*key, timestamp, timestamp.date(), *values(record, ANALYZED_FIELDS))

    history = read_rows(data_dir, "warehouse_articles")
    expected = [
        make_expected_row((row["article_id"], None, None), row["ingest_ts"], row)
        for row in history
    ]
    for msg in topics.sound("news_analyzed"):
        expected.append(
            make_expected_row((None, *position(msg)), msg["msg_ts"], msg["record"])
        )
    assert_same_rows(jobs.warehouse_sql_table(spark, data_dir), expected)


def test_reconciliation(spark, data_dir, topics):
    warehouse = read_rows(data_dir, "warehouse_articles")

    def reconcile_record(record):
        if record is None:
            return None, "unsound", 0, None
        url_matches = [row for row in warehouse if row["url"] == record["url"]]
        for status, fields in (
            ("stored", ANALYZED_FIELDS),
            ("other_labels", PROCESSED_FIELDS),
            ("other_version", ()),
        ):
            present_fields = [name for name in fields if name in record]
            matched_ids = [
                row["article_id"]
                for row in url_matches
                if values(row, present_fields) == values(record, present_fields)
            ]
            if matched_ids and (present_fields or record["url"]):
                return record["url"], status, len(matched_ids), min(matched_ids)
        return record["url"], "missing", 0, None

    expected = [
        (*position(msg), *reconcile_record(msg.get("record")))
        for msg in topics.of("news_analyzed")
    ]
    assert_same_rows(audit_load_reconcile(spark, data_dir), expected)


def test_upsert(spark, data_dir, topics):
    existing_rows = sorted(
        read_rows(data_dir, "warehouse_articles"),
        key=lambda row: (row["ingest_ts"], row["article_id"]),
    )
    current = {
        row["url"]: (*values(row, ANALYZED_FIELDS), row["ingest_ts"], "kept")
        for row in existing_rows
    }
    changes = sorted(
        topics.sound("news_analyzed"), key=lambda msg: (msg["msg_ts"], *position(msg))
    )
    for url, change in {msg["record"]["url"]: msg for msg in changes}.items():
        if url not in current or change["msg_ts"] >= current[url][-2]:
            action = "updated" if url in current else "inserted"
            current[url] = (
                *values(change["record"], ANALYZED_FIELDS),
                change["msg_ts"],
                action,
            )
    assert_same_rows(
        jobs.warehouse_upsert(spark, data_dir),
        [row for url, row in current.items() if url],
    )


def test_publishing(spark, data_dir, topics):
    expected = [
        (
            row["article_id"],
            topics.latest("news_raw")["schema_id"],
            topics.hex("news_raw", row),
        )
        for row in read_rows(data_dir, "raw_articles")
        if None not in values(row, RAW_FIELDS)
    ]
    assert_same_rows(jobs.topic_publish(spark, data_dir), expected)


def test_warehouse_replay(spark, data_dir, topics):
    rows = [
        row | {"entities": row["entities"] or []}
        for row in read_rows(data_dir, "warehouse_articles")
    ]
    expected = [
        (
            row["article_id"],
            topics.latest("news_analyzed")["schema_id"],
            topics.hex("news_analyzed", row),
        )
        for row in rows
        if None not in row["geolocations"] + row["entities"]
    ]
    assert_same_rows(jobs.message_encode_analyzed(spark, data_dir), expected)
