"""Tests for the live services with stubbed network calls. API keys, URLs and replies are synthetic."""

import io
import json
import time
from email.message import Message
from itertools import pairwise
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from newsloom.operators.inference import REPLIES_TABLE, ModelLabeller
from newsloom.plans.fetch import RESPONSES_TABLE, fetch_feeds
from newsloom.sources.feed_service import LiveFeeds, LoggedFeeds
from newsloom.sources.http import http_request
from newsloom.sources.model_service import ChatEndpoint, LiveModel
from tests.support.frames import collect_sorted_rows, table
from tests.support.replies import reply
from tests.support.stops import stopped_at


@pytest.fixture
def journal(tmp_path):
    """Return a file-backed log for recording calls made in executor processes."""
    path = tmp_path / "journal"
    path.touch()

    class Journal:
        def note(self, *values):
            with path.open("a") as file:
                file.write(json.dumps(values) + "\n")

        def entries(self):
            return [json.loads(line) for line in path.read_text().splitlines()]

    return Journal()


@pytest.fixture
def complete(journal):
    template = reply("TEXT")

    def echo_as_topic(request_json):
        text = json.loads(request_json)["messages"][1]["content"]
        journal.note(text, time.time())
        if text == "refused":
            raise TimeoutError("no answer")
        return template.replace("TEXT", text)

    return echo_as_topic


def make_raw_articles_df(spark, contents):
    return table(spark, "raw_articles", [{"content": content} for content in contents])


def test_live_feeds_retry_and_isolate_failures(spark, store, journal):
    def fake_transport(url, headers, body, timeout_s):
        journal.note(url, headers, body, timeout_s)
        if sum(entry[0] == url for entry in journal.entries()) < int(url[-1]):
            if sum(entry[0] == url for entry in journal.entries()) == 2:
                return "<html>Please wait</html>"
            raise ConnectionError("lost")
        return f'["{url}"]'

    manifest_rows = [
        {
            "source": f"feed {n}",
            "base_url": "https://feeds.example",
            "endpoint": f"/{n}",
        }
        for n in (1, 3, 4)
    ]
    service = LiveFeeds(
        "made-up-key",
        transport=fake_transport,
        sleep=lambda seconds: journal.note("pause", seconds),
    )
    results_df = fetch_feeds(
        table(spark, "feed_manifest", manifest_rows), service, store
    )

    assert collect_sorted_rows(
        results_df, "source", "answered", "attempts", "payload", "error"
    ) == [
        ("feed 1", True, 1, '["https://feeds.example/1"]', None),
        ("feed 3", True, 3, '["https://feeds.example/3"]', None),
        ("feed 4", False, 3, None, "ConnectionError: lost"),
    ]
    assert (
        store.table(RESPONSES_TABLE)
        .read()
        .dropna()
        .select("poll_id")
        .distinct()
        .count()
        == 2
    )
    assert [entry for entry in journal.entries() if entry[0] == "pause"] == [
        ["pause", 2]
    ] * 4
    requests = [entry[1:] for entry in journal.entries() if entry[0] != "pause"]
    assert requests == [[{"x-api-key": "made-up-key"}, None, 30]] * 7
    assert "made-up-key" not in repr(service)


def test_live_and_logged_feeds_share_retry_policy(spark, journal):
    scripted_responses = {
        "late": [(200, "[NaN]"), (503, None), (200, "null")],
        "down": [(200, ""), (200, "[] []"), (None, None), (200, "[]")],
        "gone": [(None, None), (200, None), (404, None)],
    }

    def fake_transport(url, headers, body, timeout_s):
        status, text = scripted_responses[url][journal.entries().count([url])]
        journal.note(url)
        if status != 200:
            raise (
                HTTPError(url, status, "refused", Message(), None)
                if status
                else TimeoutError()
            )
        return text

    attempt_log = [
        (source, *response)
        for source, responses in scripted_responses.items()
        for response in responses
    ]
    attempts_df = table(
        spark,
        "fetch_attempts",
        [
            {"source": source, "http_status": status}
            for source, status, _ in attempt_log
        ],
    )
    responses_df = table(
        spark, "feed_responses", [{"payload": text} for *_, text in attempt_log]
    )
    requests_df = spark.createDataFrame(
        [(source, source) for source in scripted_responses],
        "source string, request_url string",
    )
    live_df = LiveFeeds(
        "made-up-key", transport=fake_transport, sleep=lambda seconds: None
    ).fetch(requests_df)
    for results_df in (
        live_df,
        LoggedFeeds(attempts_df, responses_df)
        .fetch(requests_df)
        .filter("poll_id IN (1, 4, 8)"),
    ):
        assert collect_sorted_rows(
            results_df, "source", "attempts", "bad_bodies", "outcome", "payload"
        ) == [
            ("down", 3, 2, "no_answer", None),
            ("gone", 3, 1, "http_error", None),
            ("late", 3, 1, "ok", "null"),
        ]


def test_poll_saved_before_crash_is_ingested_on_restart(spark, store):
    manifest_df = table(spark, "feed_manifest", [{}])
    service = LiveFeeds("made-up-key", transport=lambda *request: "[]")
    with stopped_at(store.table(RESPONSES_TABLE)):
        fetch_feeds(manifest_df, service, store)
    fetch_feeds(manifest_df, service, store)
    assert collect_sorted_rows(
        store.table(RESPONSES_TABLE).read().groupBy("poll_id").count(), "count"
    ) == [(1,), (1,)]


def test_prompts_are_deduplicated_and_failures_are_resubmitted_only_in_later_run(
    spark, store, journal, complete
):
    labeller = ModelLabeller(LiveModel(complete, seconds_per_call=0, lanes=2), store)
    articles_df = make_raw_articles_df(spark, ["a", "", "a", "refused"])
    expected = [
        ("", "", None),
        ("a", "a", None),
        ("a", "a", None),
        ("refused", None, "TimeoutError: no answer"),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                labeller.with_labels(articles_df), "content", "topic", "failure"
            )
            == expected
        )
    assert sorted(text for text, _ in journal.entries()) == ["", "a", *["refused"] * 3]

    assert (
        collect_sorted_rows(
            labeller.with_labels(articles_df, "later"), "content", "topic", "failure"
        )
        == expected
    )
    assert [text for text, _ in journal.entries()[5:]] == ["refused"] * 3


def test_retries_only_transient_failures_and_respects_rate_limit(spark, store, journal):
    success_reply = reply("sport")

    def fail_once(request_json):
        status = int(json.loads(request_json)["messages"][1]["content"])
        journal.note(status, time.time())
        if sum(entry[0] == status for entry in journal.entries()) == 1:
            raise HTTPError("https://model.example", status, "refused", Message(), None)
        return success_reply

    labeller = ModelLabeller(LiveModel(fail_once, seconds_per_call=0.25), store)
    labelled_df = labeller.with_labels(
        make_raw_articles_df(spark, ["401", "429", "503"])
    )
    assert collect_sorted_rows(labelled_df, "content", "topic") == [
        ("401", None),
        ("429", "sport"),
        ("503", "sport"),
    ]
    start_times = [timestamp for _, timestamp in journal.entries()]
    assert len(start_times) == 5
    assert start_times[-1] - start_times[0] > 0.75


def test_committed_batches_are_not_requested_again_after_crash(
    spark, store, journal, complete
):
    labeller = ModelLabeller(
        LiveModel(complete, seconds_per_call=0, calls_per_lane_and_portion=4), store
    )
    articles_df = make_raw_articles_df(spark, "abcdefghijkl")
    with stopped_at(store.table(REPLIES_TABLE), after_commit=True):
        labeller.with_labels(articles_df)
    assert 0 < len(journal.entries()) < 12
    assert collect_sorted_rows(labeller.with_labels(articles_df), "topic") == [
        (text,) for text in "abcdefghijkl"
    ]
    assert len(journal.entries()) == 12


def test_rate_limit_applies_across_parallel_tasks(spark, store, journal, complete):
    labeller = ModelLabeller(LiveModel(complete, seconds_per_call=0.25, lanes=3), store)
    labeller.with_replies(make_raw_articles_df(spark, "abcdefghi"))
    start_times = sorted(timestamp for _, timestamp in journal.entries())
    assert len(start_times) == 9
    assert all(later - earlier > 0.15 for earlier, later in pairwise(start_times))


def test_labelling_empty_input_returns_no_rows(spark, store, complete):
    assert (
        ModelLabeller(LiveModel(complete), store)
        .with_labels(make_raw_articles_df(spark, []))
        .count()
        == 0
    )


def test_chat_endpoint_adds_model_and_api_key_and_extracts_reply():
    sent_requests = []

    def fake_transport(url, headers, body, timeout_s):
        sent_requests.append((url, headers["Authorization"], json.loads(body)))
        return json.dumps({"choices": [{"message": {"content": "the reply"}}]})

    endpoint = ChatEndpoint(
        "https://model.example/chat", "small", "made-up-key", transport=fake_transport
    )
    assert endpoint('{"temperature": 0.1}') == "the reply"
    expected_body = {
        "temperature": 0.1,
        "model": "small",
        "response_format": {"type": "json_object"},
    }
    assert sent_requests == [
        ("https://model.example/chat", "Bearer made-up-key", expected_body)
    ]


def test_http_request_omits_api_key_from_redirects_and_rejects_non_http_urls():
    response = io.BytesIO("خبر".encode())
    response.headers = Message()
    with patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        assert (
            http_request(
                "https://feeds.example/a", {"x-api-key": "made-up-key"}, None, 30
            )
            == "خبر"
        )
    (request,) = mock_urlopen.call_args.args
    assert (request.get_method(), request.headers, mock_urlopen.call_args.kwargs) == (
        "GET",
        {},
        {"timeout": 30},
    )
    assert request.unredirected_hdrs == {"X-api-key": "made-up-key"}
    with pytest.raises(ValueError, match="not a web address"):
        http_request("file:///secrets", {}, None, 30)
