"""Tests for feed parsing and validation. Payloads are synthetic, and many are deliberately malformed."""

import json
import random

import pytest

from newsloom.operators.feeds import normalize_items, validate_items
from newsloom.reports.feeds import key_drift
from tests.support.frames import assert_same_rows, collect_sorted_rows, table
from tests.support.fuzzing import mutate_seeds, strict_loads

FIELDS = ("title", "date", "image", "content", "url")

ARTICLE_CASES = {
    '[{"title":"t"}]': ("t", "", "", "", ""),
    '{"results":[{"headline":"h","pubDate":"d","imageUrl":"i"}]}': (
        "h",
        "d",
        "i",
        "",
        "",
    ),
    '[{"title":"","headline":"h"}]': ("", "", "", "", ""),
    '[{"title":null,"headline":"h"}]': (None, "", "", "", ""),
    '[{"title":"first","title":" last "}]': (" last ", "", "", "", ""),
    '{"results":3,"results":[{"title":"t","source":"x","author":{"url":"y"}}]}': (
        "t",
        "",
        "",
        "",
        "",
    ),
    '[{"title":5,"date":false,"image":[1, "a b"],"content":{"z": "\\" ", "a": null}}]': (
        ("5", "false", '[1,"a b"]', '{"z":"\\" ","a":null}', "")
    ),
    '[{"t\\u0069tle":"\\u0022 a\\" \\\\u0022 \\ud83d\\ude00"}]': (
        '" a" \\u0022 😀',
        "",
        "",
        "",
        "",
    ),
    '{"results":[{"title":"half an emoji \\ud83d"}]}': (
        "half an emoji ?",
        "",
        "",
        "",
        "",
    ),
}

REJECT_CASES = {
    None: [(-1, "not_json")],
    " ": [(-1, "not_json")],
    "[] []": [(-1, "not_json")],
    '[],["end"]]': [(-1, "not_json")],
    '[{"title":"t"}]]': [(-1, "not_json")],
    '[{"title":"t"},]': [(-1, "not_json")],
    "[{'title':'t'}]": [(-1, "not_json")],
    '[{"title":NaN}]': [(-1, "not_json")],
    '{"a":"x\\q,"results":[]}': [(-1, "not_json")],
    "null": [(-1, "bad_shape")],
    '"[]"': [(-1, "bad_shape")],
    '{"message":"quota"}': [(-1, "bad_shape")],
    '{"results":"[]"}': [(-1, "bad_shape")],
    '{"results":[],"results":{}}': [(-1, "bad_shape")],
    "[]": [],
    "\n{ }": [],
    '{"results":[]}': [],
    '[null,"{\\"title\\":1}",[{"title":"t"}]]': [
        (0, "not_object"),
        (1, "not_object"),
        (2, "not_object"),
    ],
    '[{},{"Title":"t"},{"title":"t","url":null}]': [
        (0, "no_title"),
        (1, "no_title"),
        (2, "null_field"),
    ],
    '[{"title":"t","date":"d","pubDate":null}]': [],
}


def responses(spark, payloads):
    return table(
        spark,
        "feed_responses",
        [
            {"poll_id": index, "payload": payload}
            for index, payload in enumerate(payloads)
        ],
    )


def test_normalizes_items_to_articles(spark):
    expected = [
        (index, "source", *fields)
        for index, fields in enumerate(ARTICLE_CASES.values())
    ]
    assert (
        collect_sorted_rows(
            normalize_items(responses(spark, ARTICLE_CASES)),
            "poll_id",
            "source",
            *FIELDS,
        )
        == expected
    )


def test_preserves_numeric_literals_verbatim(spark):
    numbers = [
        "1738750500.0",
        "1e400",
        "12345678901234567890.5",
        "-0",
        "1.50E-3",
        "9" * 1200,
    ]
    format_nested = '{{"#":[{0},"#1",{{"a":{0}}}],"b":"\\"#2\\" 3,"}}'.format
    payloads = [
        f'{{"n":1.0,"results":[{{"title": {number} ,"date":{format_nested(number)}}}]}}'
        for number in numbers
    ]
    expected = [
        (index, number, format_nested(number)) for index, number in enumerate(numbers)
    ]
    assert (
        collect_sorted_rows(
            normalize_items(responses(spark, payloads)), "poll_id", "title", "date"
        )
        == expected
    )


def test_parses_response_with_many_strings_and_escapes(spark):
    payload = json.dumps([{"title": "é" * 50_000, "tags": ["a"] * 50_000, "date": 0.5}])
    assert collect_sorted_rows(
        normalize_items(responses(spark, [payload])), "title", "date"
    ) == [("é" * 50_000, "0.5")]


def test_invalid_responses_and_items_have_reject_reason(spark):
    rejected_df = validate_items(responses(spark, REJECT_CASES)).filter(
        "reason IS NOT NULL"
    )
    expected = [
        (index, *reject)
        for index, rejects in enumerate(REJECT_CASES.values())
        for reject in rejects
    ]
    assert collect_sorted_rows(rejected_df, "poll_id", "item_pos", "reason") == expected


def test_retains_original_text_only_for_rejected_rows(spark):
    validated_df = validate_items(
        responses(
            spark, ["<html>", '[{"title": "t"}, {"a": "b c"}, "say \\"x\\"", null]']
        )
    )
    originals = [
        original
        for _, _, original in collect_sorted_rows(
            validated_df, "poll_id", "item_pos", "original"
        )
    ]
    assert originals == ["<html>", None, '{"a":"b c"}', '"say \\"x\\""', "null"]


@pytest.mark.parametrize("limit", [1, 30])
def test_item_limit_applies_before_validation(spark, limit):
    payload = json.dumps([3, *({"title": "t"} for _ in range(34))])
    assert collect_sorted_rows(
        normalize_items(responses(spark, [payload]), limit), "item_pos"
    ) == [(n,) for n in range(1, limit)]


def test_key_drift_uses_last_value_of_duplicate_key(spark):
    profile_df = key_drift(
        responses(spark, ['[{"date": "5", "date": 5, " url": "true"}]'])
    )
    assert collect_sorted_rows(
        profile_df, "item_key", "value_type", "item_count", "mapped"
    ) == [
        (" url", "string", 1, False),
        ("date", "number", 1, True),
    ]


def test_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    def get_expected_results(payload):
        try:
            document = strict_loads(payload)
        except ValueError:
            return [(-1, "not_json")]
        items = (
            (document.get("results") if document else [])
            if isinstance(document, dict)
            else document
        )
        if not isinstance(items, list):
            return [(-1, "bad_shape")]
        return [
            (position, get_reject_reason(item)) for position, item in enumerate(items)
        ]

    def get_reject_reason(item):
        if not isinstance(item, dict):
            return "not_object"
        if "title" not in item:
            return "no_title"
        return "null_field" if None in (item["title"], item.get("url", "")) else None

    seeds = [
        '[{"title":"a\\"b","url":null},3,{"title":[1,{"a":"\\n"}]}]',
        '{"n":"x","results":[{"title":true},"s"],"m":{}}',
        '[{"title":-1.5e3,"url":0},10]',
    ]
    payloads = mutate_seeds(seeds, 20_000, random.Random(1))
    expected = [
        (index, *result)
        for index, payload in enumerate(payloads)
        for result in get_expected_results(payload)
    ]
    assert_same_rows(
        validate_items(responses(spark, payloads)).select(
            "poll_id", "item_pos", "reason"
        ),
        expected,
    )
