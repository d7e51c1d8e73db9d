"""Tests for streaming tables across micro-batches, covering late data and batch replay after a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.settings import Settings
from newsloom.sources.inputs import Inputs
from newsloom.streaming import queries
from newsloom.streaming.answers import AnswerMatches
from newsloom.streaming.articles import LatestVersions, NewUrls
from newsloom.streaming.counts import PlaceWindows
from newsloom.streaming.late_messages import LateMessages
from newsloom.streaming.outages import FeedOutages
from newsloom.streaming.runner import run_stream
from newsloom.streaming.sessions import EntitySpells
from tests.support.frames import add_input_file, at, read_rows, collect_sorted_rows
from tests.support.replies import make_model_call_row
from tests.support.stops import stopped_at


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that adds one file per table, crashes the job after its output commit, then reruns it."""

    def run_with_restart(job, **rows_by_table):
        for name, rows in rows_by_table.items():
            add_input_file(tmp_path, name, rows)
        streams = [Inputs(spark, str(tmp_path)).stream(name) for name in rows_by_table]
        with stopped_at(store.table(job.NAME), after_commit=True):
            job.run(*streams)
        job.run(*streams)

    return run_with_restart


def test_deduplicates_urls_across_batches(store, deliver):
    job = NewUrls(store)
    deliver(
        job,
        raw_articles=[
            {"article_id": 5, "url": " a"},
            {"article_id": 6, "url": " "},
            {"url": None},
        ],
    )
    deliver(
        job,
        raw_articles=[
            {"url": "a ", "ingest_ts": at(days=-400)},
            {"url": ""},
            {"url": "A"},
        ],
    )
    expected = [("", 2, 2), ("", 6, 6), ("A", None, 3), ("a", None, 5)]
    assert (
        collect_sorted_rows(job.table.read(), "url", "solo_id", "article_id")
        == expected
    )


def test_emits_each_ingested_url_exactly_once(spark, data_dir):
    raw_rows = {
        (url, None if url else row["article_id"], row["article_id"], row["ingest_ts"])
        for row in read_rows(data_dir, "raw_articles")
        if row["url"] is not None
        for url in [row["url"].strip(" ")]
    }
    emitted_rows = collect_sorted_rows(queries.stream_new_urls(spark, data_dir))
    assert set(emitted_rows) <= raw_rows
    assert (
        len(emitted_rows)
        == len({row[:2] for row in emitted_rows})
        == len({row[:2] for row in raw_rows})
    )


def test_late_older_version_is_counted_but_does_not_replace_latest(store, deliver):
    job = LatestVersions(store)
    deliver(job, raw_articles=[{"article_id": 1, "title": "newer"}])
    deliver(
        job,
        raw_articles=[{"article_id": 2, "title": "older", "ingest_ts": at(days=-9)}],
    )
    assert collect_sorted_rows(
        job.table.read(), "title", "first_seen", "sightings"
    ) == [("newer", at(days=-9), 2)]


def test_window_counts_persist_across_restarts(store, deliver):
    job = PlaceWindows(store)
    deliver(
        job,
        warehouse_articles=[
            {"geolocations": ["p", "p"], "ingest_ts": at(hours=n)} for n in (4, 5, 900)
        ],
    )
    assert collect_sorted_rows(job.read()) == []
    deliver(job, warehouse_articles=[{"geolocations": ["p"], "ingest_ts": at()}])
    assert collect_sorted_rows(
        job.read(), "window_start", "place", "articles", "last_seen"
    ) == [(at(), "p", 3, at(hours=5))]


def test_late_article_merges_two_sessions(store, deliver):
    job = EntitySpells(store)
    deliver(
        job,
        warehouse_articles=[
            {"entities": ["e"], "ingest_ts": at(hours=hours)} for hours in (1, 7)
        ],
    )
    assert job.table.read().count() == 2
    deliver(job, warehouse_articles=[{"entities": ["e"], "ingest_ts": at(hours=2)}])
    assert collect_sorted_rows(job.table.read()) == [("e", at(hours=1), at(hours=7), 3)]


def test_joins_reply_to_article_regardless_of_arrival_order(store, deliver):
    job = AnswerMatches(store)
    early_call = make_model_call_row("b", "reply", call_id=20, called_at=at(minutes=30))
    deliver(
        job,
        raw_articles=[{"article_id": 1, "content": " a "}],
        model_responses=[early_call],
    )
    assert collect_sorted_rows(job.table.read()) == [(1, None, None)]
    late_call = make_model_call_row(
        "a", "reply", call_id=10, called_at=at(microseconds=1999)
    )
    deliver(
        job,
        raw_articles=[{"article_id": 2, "content": "b"}],
        model_responses=[late_call, early_call],
    )
    assert collect_sorted_rows(job.table.read()) == [(1, 10, 1), (2, 20, 1_800_000)]


def test_late_attempts_extend_split_and_cancel_outages(store, deliver):
    job = FeedOutages(store)

    def get_outages_after_attempts(status, *minutes):
        attempts = [
            {"poll_id": n, "started_at": at(minutes=n), "http_status": status}
            for n in minutes
        ]
        deliver(job, fetch_attempts=attempts)
        return collect_sorted_rows(job.read(), "poll_id", "failures", "recovered_at")

    assert get_outages_after_attempts(None, *range(20, 90, 10)) == [(20, 7, None)]
    assert get_outages_after_attempts(500, 10) == [(10, 8, None)]
    assert get_outages_after_attempts(200, 45, 95) == [
        (10, 4, at(minutes=45)),
        (50, 4, at(minutes=95)),
    ]
    assert get_outages_after_attempts(200, 65) == [(10, 4, at(minutes=45))]


def test_lateness_is_measured_against_previous_batches(store, deliver):
    job = LateMessages(store)
    for timestamp_by_offset in (
        {1: at(), 2: at(hours=1)},
        {3: at(minutes=30), 4: at(seconds=0.5)},
    ):
        deliver(
            job,
            topic_messages=[
                {"msg_offset": offset, "msg_ts": timestamp}
                for offset, timestamp in timestamp_by_offset.items()
            ],
        )
    assert collect_sorted_rows(
        job.table.read(), "msg_offset", "newest_before", "late_s"
    ) == [(4, at(hours=1), 3599)]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, store, tmp_path):
    add_input_file(tmp_path, "topic_labels", [{}])
    for checkpoint_name in ("one", "one", "other"):
        run_stream(
            Inputs(spark, str(tmp_path)).stream("topic_labels"),
            store.table("t").append,
            store.progress(checkpoint_name),
        )
    assert store.table("t").read().count() == 2


def test_long_running_stream_processes_new_files_until_failure(spark, store, tmp_path):
    processed_rows = []

    def process_batch(batch_df, label):
        processed_rows.extend(collect_sorted_rows(batch_df, "topic"))
        if len(processed_rows) == 2:
            raise OSError("enough")
        add_input_file(tmp_path, "topic_labels", [{"topic": "later"}])

    add_input_file(tmp_path, "topic_labels", [{"topic": "first"}])
    stream_df = Inputs(spark, str(tmp_path)).stream("topic_labels")
    with pytest.raises(StreamingQueryException, match="enough"):
        run_stream(
            stream_df, process_batch, store.progress("job"), Settings(trigger_seconds=1)
        )
    assert processed_rows == [("first",), ("later",)]
