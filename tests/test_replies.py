"""Tests for model requests and reply parsing. All replies are synthetic, and many are deliberately malformed."""

import json
import random

from newsloom.operators import queries
from newsloom.operators.prompts import TOOL_NAME
from newsloom.operators.replies import parse_replies
from tests.support.frames import collect_dicts, read_rows, collect_sorted_rows, table
from tests.support.fuzzing import mutate_seeds, strict_loads
from tests.support.replies import reply, make_tool_calls_reply, make_tool_call

EXPECTED_LABELS = {"topic": "t", "geolocations": ["g"], "entities": []}

REPLY_CASES = {
    None: "no_response",
    f"```json\n{reply()}\n```": "bad_response",
    reply() + " Done!": "bad_response",
    reply()[:-3]: "bad_response",
    f"[{reply()}]": "bad_response",
    '{"tool_calls": "[]"}': "bad_response",
    make_tool_calls_reply(make_tool_call(EXPECTED_LABELS), None): "bad_response",
    make_tool_calls_reply(
        {"tool_name": TOOL_NAME, "tool_parameters": EXPECTED_LABELS}
    ): "bad_response",
    make_tool_calls_reply(
        make_tool_call(EXPECTED_LABELS), {"tool_name": 1, "tool_parameters": "{}"}
    ): "bad_response",
    make_tool_calls_reply(): "no_call",
    make_tool_calls_reply(make_tool_call(EXPECTED_LABELS, TOOL_NAME + " ")): "no_call",
    make_tool_calls_reply(make_tool_call(str(EXPECTED_LABELS))): "bad_parameters",
    make_tool_calls_reply(make_tool_call([EXPECTED_LABELS])): "bad_parameters",
    make_tool_calls_reply(
        make_tool_call(""), make_tool_call(EXPECTED_LABELS)
    ): "bad_parameters",
    make_tool_calls_reply(make_tool_call({})): "bad_fields",
    make_tool_calls_reply(make_tool_call(EXPECTED_LABELS | {"topic": 3})): "bad_fields",
    make_tool_calls_reply(
        make_tool_call(EXPECTED_LABELS | {"entities": None})
    ): "bad_fields",
    reply(geolocations='["g"]'): "bad_fields",
    reply(entities=["e", {"name": "e"}]): "bad_fields",
    reply(entities=[None]): "bad_fields",
    make_tool_calls_reply(
        make_tool_call("?", "other"),
        make_tool_call(EXPECTED_LABELS | {"extra": 1}),
        make_tool_call("?"),
    ): "ok",
}


def parse_response_texts(spark, responses):
    return parse_replies(
        table(spark, "model_responses", [{"response": text} for text in responses])
    )


def test_assigns_first_matching_outcome_to_each_reply(spark):
    actual = collect_sorted_rows(
        parse_response_texts(spark, REPLY_CASES), "call_id", "outcome", "topic"
    )
    assert [row[1:] for row in actual] == [
        (outcome, "t" if outcome == "ok" else None) for outcome in REPLY_CASES.values()
    ]


def test_preserves_labels_verbatim(spark):
    parameters = '{"topic": 1, "topic": " any \\" ", "geolocations": ["b", "a", "b"], "entities": ["", " 5", "[1]"]}'
    parsed_df = parse_response_texts(
        spark, [make_tool_calls_reply(make_tool_call(parameters))]
    )
    assert collect_sorted_rows(parsed_df, "topic", "geolocations", "entities") == [
        (' any " ', ["b", "a", "b"], ["", " 5", "[1]"])
    ]


def test_fuzzed_parameter_validation_matches_strict_json_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(strict_loads(text), dict)
        except ValueError:
            return False

    texts = mutate_seeds(
        [json.dumps(EXPECTED_LABELS | {"note": 'a "b"'})], 10_000, random.Random(2)
    )
    actual = collect_sorted_rows(
        parse_response_texts(
            spark, [make_tool_calls_reply(make_tool_call(text)) for text in texts]
        ),
        "call_id",
        "outcome",
    )
    is_parsed_by_text = {
        text: outcome != "bad_parameters"
        for text, (_, outcome) in zip(texts, actual, strict=True)
    }
    assert [
        text
        for text, is_parsed in is_parsed_by_text.items()
        if is_parsed != is_json_object(text)
    ] == []


def test_requests_include_truncated_text_and_topic_list(spark, data_dir):
    articles = [
        row for row in read_rows(data_dir, "raw_articles") if row["url"] is not None
    ]
    text_by_id = {
        row["article_id"]: "No Content" if row["content"] is None else row["content"]
        for row in articles
    }
    requests = collect_dicts(queries.enrich_request(spark, data_dir))
    assert sorted(row["article_id"] for row in requests) == sorted(text_by_id)

    system_prompt = json.loads(requests[0]["request_json"])["messages"][0]["content"]
    for row in requests:
        text = text_by_id[row["article_id"]].strip(" ")
        assert (row["user_text"], row["truncated"]) == (text[:6000], len(text) > 6000)
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": text[:6000]},
        ]
        assert json.loads(row["request_json"]) == {
            "temperature": 0.1,
            "max_tokens": 1000,
            "messages": messages,
        }

    labels = sorted(
        read_rows(data_dir, "topic_labels"), key=lambda label: label["topic_id"]
    )
    assert "\n".join(f"- {label['topic']}" for label in labels) in system_prompt
    assert all(word in system_prompt for word in (TOOL_NAME, *EXPECTED_LABELS))
