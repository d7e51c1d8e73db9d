"""End-to-end query tests on small synthetic datasets, with hand-computed results for ties, nulls and boundaries."""

import json
import math
from datetime import date, timedelta

import pytest

from newsloom.learning import queries as learning
from newsloom.operators import queries as operators
from newsloom.plans import queries as plans
from newsloom.reports import queries as reports
from newsloom.sources.inputs import SCHEMAS
from newsloom.streaming import queries as streaming
from tests.support.frames import add_input_file, assert_same_rows, at
from tests.support.plain_avro import SCHEMA_VERSIONS
from tests.support.replies import make_model_call_row, reply

FIXED_TABLES = {
    "schema_versions": SCHEMA_VERSIONS,
    "topic_labels": [
        {"topic_id": 1, "topic": "sport"},
        {"topic_id": 2, "topic": "money"},
    ],
    "topic_terms": [
        {"topic_id": topic_id, "term": term}
        for topic_id, terms in {
            1: ["Goal", " goal", None],
            2: ["أَسهم", "bank", "two words"],
            9: ["lost"],
        }.items()
        for term in terms
    ],
    "name_terms": [
        {"kind": kind, "term": term, "full_name": name}
        for kind, term, name in [
            ("place", "new york", "New York"),
            ("place", "york", "York"),
            ("place", "york", "Duchy"),
            ("place", "...", "Nowhere"),
            ("entity", "ann lee", "Ann Lee"),
            ("entity", "lee", "Ann Lee"),
        ]
    ],
}
# Leaves room for exactly four more characters within the prompt limit of 6,000 code points.
NEAR_LIMIT_TEXT = "😀" * 5996
DAY = date(2025, 2, 3)


def rows(columns, *values):
    return [
        dict(zip(columns.split(), row if " " in columns else [row], strict=True))
        for row in values
    ]


def feed(*urls):
    return json.dumps([{"title": "t", "url": url} for url in urls])


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name in SCHEMAS:
            add_input_file(tmp_path, name, (FIXED_TABLES | tables).get(name, []))
        return query(spark, str(tmp_path))

    return run_query


def test_enrich_topic_selects_most_hits_and_breaks_ties_by_lowest_id(run):
    contents = [
        "GOAL, bank",
        "goal اسهم إسـهم",
        "two words lost goals",
        None,
        NEAR_LIMIT_TEXT + "bankgoal goal goal",
    ]
    assert_same_rows(
        run(operators.enrich_topic, raw_articles=rows("content", *contents)),
        [
            (1, 1, "sport", 1),
            (2, 2, "money", 2),
            *((n, None, "unclassified", 0) for n in (3, 4)),
            (5, 2, "money", 1),
        ],
    )


def test_enrich_geolocations_orders_by_first_mention_then_name(run):
    articles = rows("content", "New-York", "york, new york", "yorkshire ... new", None)
    assert_same_rows(
        run(operators.enrich_geolocations, raw_articles=articles),
        [
            (1, ["New York", "Duchy", "York"]),
            (2, ["Duchy", "York", "New York"]),
            (3, []),
            (4, []),
        ],
    )


def test_enrich_entities_counts_full_name_and_overlapping_suffix_as_one_mention(run):
    articles = rows(
        "content", "so Ann Lee met Lee", "ann leek", NEAR_LIMIT_TEXT + "ann lee"
    )
    assert_same_rows(
        run(operators.enrich_entities, raw_articles=articles), [(1, "Ann Lee", 1, 2)]
    )


def test_dictionary_labels_are_attached_to_cleaned_articles(run):
    articles = rows("content url", (" goal by Lee ", "u"), (None, ""), ("goal", None))
    result_df = run(plans.analyze_with_dictionary, raw_articles=articles)
    assert_same_rows(
        result_df.select(
            "article_id", "content", "word_count", "topic", "geolocations", "entities"
        ),
        [
            (1, "goal by Lee", 3, "sport", [], ["Ann Lee"]),
            (2, "No Content", 2, "unclassified", [], []),
        ],
    )


def test_skip_analyzed_reuses_latest_complete_labels_and_requests_each_new_text_once(
    run,
):
    raw_articles = rows(
        "content url", (" a ", ""), ("b", None), ("b", ""), ("b ", ""), (None, "")
    )
    warehouse_articles = rows(
        "content ingest_ts topic entities",
        ("a", at(hours=1), "tied", []),
        ("a", at(hours=1), "greater id", []),
        ("a", at(), "older", []),
        ("b", at(), "incomplete", None),
        ("No Content", at(), "placeholder", []),
    )
    result_df = run(
        operators.enrich_skip_analyzed,
        raw_articles=raw_articles,
        warehouse_articles=warehouse_articles,
    )
    assert_same_rows(
        result_df.select("article_id", "action", "from_id", "topic"),
        [
            (1, "reuse", 2, "greater id"),
            (3, "ask", 3, None),
            (4, "wait", 3, None),
            (5, "reuse", 5, "placeholder"),
        ],
    )


def test_fallback_uses_dictionary_when_latest_response_is_invalid_or_missing(run):
    calls = [
        make_model_call_row("a", reply("any", ["z", "z"])),
        make_model_call_row("a", None),
        make_model_call_row("goal", reply()),
        make_model_call_row("goal", "{"),
    ]
    assert_same_rows(
        run(
            operators.enrich_with_fallback,
            raw_articles=rows("content", " a", "goal", "lee"),
            model_responses=calls,
        ),
        [
            (1, "model", "ok", "any", ["z", "z"], []),
            (2, "dictionary", "bad_response", "sport", [], []),
            (3, "dictionary", "no_response", "unclassified", [], ["Ann Lee"]),
        ],
    )


def test_fetch_retry_stops_at_first_success_or_third_attempt(run):
    attempts = rows(
        "poll_id attempt_no http_status elapsed_ms",
        *[(1, 1, 399, 5), (1, 2, 500, 7)],
        *[(2, 1, None, None), (2, 1, None, None), (2, 3, 400, 10), (2, 5, 200, 1)],
        *[(3, 1, 500, 1), (3, 2, 429, 1), (3, 3, None, 1), (3, 4, 200, 1)],
    )
    assert_same_rows(
        run(operators.feed_fetch_retry, fetch_attempts=attempts).drop("source"),
        [(1, 1, True, 399, 5), (2, 3, True, 200, 34_011), (3, 3, False, None, 4003)],
    )


def test_reverting_to_earlier_text_creates_new_revision(run):
    articles = rows(
        "url ingest_ts title content",
        ("u", at(hours=2), "t", "a"),
        ("u", at(), "t", "a"),
        ("u", at(), "t", "a"),
        ("u", at(), "T", "a"),
        ("u", at(hours=3), "t", "b"),
        ("", at(), "t", "a"),
    )
    assert_same_rows(
        run(plans.article_revisions, warehouse_articles=articles),
        [
            ("u", 1, 2, at(), at(), 2, False, False),
            ("u", 2, 4, at(), at(hours=2), 1, True, False),
            ("u", 3, 1, at(hours=2), at(hours=3), 1, True, False),
            ("u", 4, 5, at(hours=3), None, 1, False, True),
        ],
    )


def test_drop_replays_deduplicates_regardless_of_labels_but_keeps_empty_urls(run):
    articles = rows(
        "url ingest_ts topic image",
        ("u", at(hours=1), "late", ""),
        ("u", at(), "first", ""),
        ("u", at(), "tied", ""),
        ("u", at(), "edited", "new"),
        *[("", at(), "alone", "")] * 2,
    )
    assert_same_rows(
        run(plans.warehouse_drop_replays, warehouse_articles=articles).select(
            "topic", "copies", "last_seen"
        ),
        [
            ("first", 3, at(hours=1)),
            ("edited", 1, at()),
            ("alone", 1, at()),
            ("alone", 1, at()),
        ],
    )


def test_stage_counts_attribute_each_item_to_its_final_stage(run):
    items = [{"title": "t", "content": content} for content in ("a", "a", "b")]
    responses = rows("source payload", ("s", json.dumps([*items, {}])), ("z", None))
    assert_same_rows(
        run(
            plans.audit_stage_counts,
            feed_responses=responses,
            model_responses=[make_model_call_row("a", reply())],
        ),
        [
            ("s", "load", "loaded", 2, 0.5),
            ("s", "analyze", "no_response", 1, 0.25),
            ("s", "ingest", "no_title", 1, 0.25),
            ("z", "ingest", "not_json", 1, 1.0),
        ],
    )


def test_truncation_losses_include_only_names_absent_from_prompt(run):
    articles = rows(
        "content", NEAR_LIMIT_TEXT + "york", NEAR_LIMIT_TEXT + "lee york ann lee"
    )
    result_df = run(reports.model_truncation_losses, raw_articles=articles)
    assert_same_rows(result_df, [(2, "source", 12, 3, ["Duchy", "York"])])


def test_topic_windows_include_start_and_exclude_end(run):
    articles = rows(
        "ingest_ts topic source word_count",
        (at(minutes=30), "sport", "a", 1),
        (at(), "sport", "a", 2),
        (at(minutes=30, microseconds=-1), "sport", "A", 4),
        (at(), "sport", "a", 8),
        (at(), "Sport", "a", 16),
    )
    assert_same_rows(
        run(streaming.stream_topic_windows, warehouse_articles=articles),
        [
            (at(), "sport", 3, 14, 2),
            (at(), "other", 1, 16, 1),
            (at(minutes=30), "sport", 1, 1, 1),
        ],
    )


def test_learn_topic_terms_requires_five_articles_and_odds_ratio_above_one(run):
    sport_rows = [("sport", "b a a both four")] * 4 + [("sport", "A B both")]
    articles = rows(
        "topic content", *sport_rows, *[("money", "both")] * 5, ("unlisted", "a")
    )
    assert_same_rows(
        run(learning.learn_topic_terms, warehouse_articles=articles),
        [(1, 1, "a", 5, 121.0), (1, 2, "b", 5, 121.0)],
    )


def test_learn_gazetteer_requires_two_sources_and_three_distinct_texts(run):
    articles = rows(
        "source content geolocations entities",
        ("s", "1", ["Old Town", "York", "one source", "two texts"], ["old town"]),
        ("s", "2", ["old-town", "York", "one source"], None),
        ("s", "4", ["one source"], []),
        *[("z", "3", ["York", "two texts", None], ["OLD TOWN", "!"])] * 2,
    )
    assert_same_rows(
        run(learning.learn_gazetteer, warehouse_articles=articles),
        [("old town", "place", 2, 3, 2 / 3)],
    )


def test_coverage_rollup_subtotals_count_distinct_urls(run):
    articles = rows(
        "topic url word_count", ("", "u", 1), ("sport", "u", 2), ("sport", "", 4)
    )
    assert_same_rows(
        run(reports.coverage_rollup, warehouse_articles=articles),
        [
            (0, None, None, None, 3, 1, 7),
            (1, DAY, None, None, 3, 1, 7),
            (2, DAY, "source", None, 3, 1, 7),
            (3, DAY, "source", "", 1, 1, 1),
            (3, DAY, "source", "sport", 2, 1, 6),
        ],
    )


def test_source_topic_mix_uses_latest_record_per_url(run):
    without_url = [("", "s", "?"), ("", "z", "sport"), ("", "z", "sport")]
    articles = rows(
        "url source topic", ("u", "z", "money"), ("u", "s", "sport"), *without_url
    )
    assert_same_rows(
        run(reports.source_topic_mix, warehouse_articles=articles),
        [
            ("s", "sport", 1, 0.5, 0.5 / 0.75),
            ("s", "other", 1, 0.5, 2.0),
            ("z", "sport", 2, 1.0, 1 / 0.75),
        ],
    )


def test_top_ten_entities_break_ties_by_name(run):
    articles = rows(
        "topic source ingest_ts entities",
        ("sport", "late", at(hours=1), [*"abcdefghijk", "a", "", None]),
        ("sport", "early", at(), ["k"]),
        ("sport", "tied", at(), ["k"]),
        ("Sport", "other", at(), ["j"]),
    )
    tied_rows = [
        (rank_no, name, 1, 1, "late", at(hours=1))
        for rank_no, name in enumerate("abcdefghi", 2)
    ]
    result_df = run(reports.top_entities_by_topic, warehouse_articles=articles)
    assert_same_rows(
        result_df.drop("topic"), [(1, "k", 3, 3, "early", at()), *tied_rows]
    )


def test_top_places_are_compared_with_previous_calendar_day(run):
    articles = rows(
        "ingest_ts geolocations entities",
        (at(days=1, microseconds=-1), ["p", "p"], None),
        (at(days=1), ["q", "p"], ["y", "x"]),
        (at(days=1), ["q"], ["y"]),
        (at(days=3), ["q"], []),
    )
    assert_same_rows(
        run(reports.top_places_daily, warehouse_articles=articles),
        [
            (DAY, 1, "p", 1, 0, None),
            (date(2025, 2, 4), 1, "q", 2, 0, "y"),
            (date(2025, 2, 4), 2, "p", 1, 1, "x"),
            (date(2025, 2, 6), 1, "q", 1, 0, None),
        ],
    )


def test_entity_cooccurrence_requires_three_articles_per_pair(run):
    entity_lists = [
        ["b", "a", "a", "c"],
        ["a", "b", "c"],
        ["a", "b"],
        ["a"],
        ["c"],
        [""],
        None,
    ]
    result_df = run(
        reports.entity_cooccurrence, warehouse_articles=rows("entities", *entity_lists)
    )
    assert_same_rows(result_df, [("a", "b", 3, 4, 3, 3 * 5 / (4 * 3))])


def test_entity_trends_require_full_baseline_week_and_score_of_at_least_three(run):
    first_day = [(at(), ["at", "below"])] * 7 + [(at(), ["below"])]
    later_days = (
        [(at(days=6), ["early"])] * 9
        + [(at(days=7), ["at", "below"])] * 6
        + [(at(days=7), ["few"])] * 4
    )
    result_df = run(
        reports.entity_trends,
        warehouse_articles=rows("ingest_ts entities", *first_day, *later_days),
    )
    assert_same_rows(result_df, [("at", date(2025, 2, 10), 6, 1.0, 3.0)])


def test_syndication_origin_is_earliest_source_with_ties_broken_by_name(run):
    articles = rows(
        "content source ingest_ts",
        *[("x", "b", at()), ("x", "a", at()), ("x", "b", at(days=1))],
        *[("y", "a", at()), ("y", "b", at(seconds=1.5))],
        *[("No Content", "b", at()), ("No Content", "a", at(days=1))],
    )
    assert_same_rows(
        run(reports.syndicated_copies, warehouse_articles=articles),
        [("a", "b", 2, 0.75, 1.5)],
    )


def test_delivery_audit_counts_offset_gaps_and_duplicate_values_per_partition(run):
    values = [
        (0, 63, b"ab"),
        (0, 64, b"ab"),
        (0, 66, None),
        (0, 2**40, b""),
        (1, 5, None),
    ]
    messages = rows("partition_no msg_offset msg_value", *values)
    assert_same_rows(
        run(reports.audit_delivery, topic_messages=messages).drop("topic_name"),
        [(0, 4, 63, 2**40, 2, 1, 4, 1), (1, 1, 5, 5, 0, 1, 0, 0)],
    )


def test_backlog_uses_latest_commit_even_if_offset_rewinds(run):
    produced = [(0, 2, at()), (0, 3, at(hours=2)), (0, 9, at(hours=1)), (1, 0, at())]
    committed = [(0, 99, at(days=-1)), (0, 3, at()), (0, 1, at()), (2, 4, at())]
    messages = rows("partition_no msg_offset msg_ts", *produced)
    commits = rows("partition_no next_offset committed_at", *committed)
    assert_same_rows(
        run(
            reports.audit_backlog, topic_messages=messages, consumer_offsets=commits
        ).drop("group_name", "topic_name"),
        [(0, 3, 2, at(hours=1)), (1, None, 1, at()), (2, 4, 0, None)],
    )


def test_poll_novelty_counts_url_as_new_once_per_source(run):
    responses = rows(
        "source fetched_at payload",
        ("s", at(hours=1), feed("a", "b", "")),
        ("s", at(), feed(" a", "a")),
        ("s", at(), "<html>"),
        ("z", at(), feed("a")),
    )
    assert_same_rows(
        run(reports.feed_poll_novelty, feed_responses=responses),
        [
            (1, "s", 3, 2, 1),
            (2, "s", None, 1, 1),
            (3, "s", 2, 0, 0),
            (4, "z", None, 1, 1),
        ],
    )


def test_feed_limit_losses_include_only_articles_never_within_limit(run):
    responses = rows(
        "fetched_at payload",
        (at(), feed(*[""] * 29, "last", "lost", "lost ", "saved")),
        (at(hours=1), feed("saved", *[""] * 39, "lost")),
    )
    result_df = run(reports.feed_limit_losses, feed_responses=responses)
    assert_same_rows(result_df, [("source", "lost", 30, 2, at(), at(hours=1))])


def test_feed_health_groups_polls_by_start_date_and_includes_unpolled_manifest_feeds(
    run,
):
    throttled_attempt = (1, 1, "a", at(hours=23, minutes=59), 429, 10)
    attempts = rows(
        "poll_id attempt_no source started_at http_status elapsed_ms",
        throttled_attempt,
        throttled_attempt,
        (1, 2, "a", at(days=1), 399, 30),
        (2, 1, "x", at(days=2), None, None),
        (2, 2, "x", at(days=2), 400, None),
    )
    later_day = DAY + timedelta(days=2)
    assert_same_rows(
        run(
            reports.feed_health_daily,
            fetch_attempts=attempts,
            feed_manifest=rows("source", "a"),
        ),
        [
            ("a", DAY, True, 1, 2, 0, 1, 0, 20.0),
            ("a", later_day, True, 0, 0, 0, 0, 0, None),
            ("x", later_day, False, 1, 2, 1, 0, 1, None),
        ],
    )


def test_key_drift_uses_last_duplicate_key_regardless_of_escaping(run):
    first_ts, second_ts = at(), at(hours=1)
    responses = rows(
        "fetched_at payload",
        (first_ts, r'[{"title": 1, "\u0074itle": "t", "tags": []}, 7]'),
        (
            second_ts,
            '{"results": [{"title": "u", "url": null, "Title": {"date": true}}]}',
        ),
        (second_ts, '[{"title": "cut off"'),
    )
    assert_same_rows(
        run(reports.feed_key_drift, feed_responses=responses).drop("source"),
        [
            ("title", "string", 2, first_ts, second_ts, True),
            ("tags", "array", 1, first_ts, first_ts, False),
            ("url", "null", 1, second_ts, second_ts, True),
            ("Title", "object", 1, second_ts, second_ts, False),
        ],
    )


def test_schema_id_is_signed_and_resolves_to_highest_version_in_topic_subject(run):
    versions = rows(
        "subject version_no schema_id",
        ("t_value", 1, 7),
        ("t_value", 2, 8),
        ("t_value", 3, 7),
        ("u_value", 1, 9),
    )
    bodies = [(7, b"ab"), (7, b""), (8, b"x"), (9, b""), (-1, b"")]
    framed = [
        b"\0" + schema_id.to_bytes(4, signed=True) + body for schema_id, body in bodies
    ]
    messages = [
        {"topic_name": "t", "msg_value": value}
        for value in (*framed, b"\0\0\0\0", b"\1\0\0\0\7", None)
    ]
    assert_same_rows(
        run(
            reports.message_schema_usage,
            topic_messages=messages,
            schema_versions=versions,
        ).drop("topic_name", "day"),
        [
            (7, 3, True, 2, 2),
            (8, 2, False, 1, 1),
            (9, None, False, 1, 0),
            (-1, None, False, 1, 0),
        ],
    )


def test_clean_impact_reports_first_matching_effect_per_field(run):
    fields = "title date image content url source"
    articles = rows(
        fields,
        (None, None, " i", "  ", "\tu", None),
        (" t", "d", "i", None, None, " s "),
    )
    effects = ["filled", "still_null", "trimmed", "empty", "unchanged", "filled"]
    assert_same_rows(
        run(reports.clean_impact_report, raw_articles=articles),
        [
            *(
                ("Unknown", field, effect, 1)
                for field, effect in zip(fields.split(), effects, strict=True)
            ),
            *(("s", field, "dropped", 1) for field in fields.split()),
        ],
    )


def test_quality_audit_checks_untrimmed_values_and_excludes_empty_urls_from_duplicates(
    run,
):
    articles = rows(
        "title content url word_count topic entities",
        ("Untitled", "No Content", "u", 2, "sport", None),
        (" Untitled", "", "u", 1, "sport ", []),
        ("t", " ", "", 1, "money", []),
        ("t", "a\tb", "", 1, "money", []),
    )
    assert_same_rows(
        run(reports.warehouse_quality_audit, warehouse_articles=articles),
        [("source", 4, 1, 1, 2, 1, 1, 1, 1)],
    )


def test_names_grounding_matches_substrings_but_ignores_title_and_text_past_prompt_limit(
    run,
):
    articles = rows(
        "content geolocations entities",
        (
            "وبغداد New-York",
            ["بغداد", "new  york", "Paris", "Paris", None, "..."],
            None,
        ),
        (NEAR_LIMIT_TEXT + "annalee", [], ["Anna", "lee", "title"]),
    )
    assert_same_rows(
        run(reports.names_grounding, warehouse_articles=articles),
        [(1, "place", "Paris"), (2, "entity", "lee"), (2, "entity", "title")],
    )


def test_preferred_spelling_has_most_articles_per_kind_with_ties_broken_by_sort_order(
    run,
):
    articles = rows(
        "geolocations entities",
        (["york", "york", "York"], ["ann lee"]),
        (["...", None], ["ann lee", "Ann-Lee"]),
        ([], ["york"]),
        ([], None),
    )
    assert_same_rows(
        run(reports.name_spelling_variants, warehouse_articles=articles),
        [
            ("place", "york", "york", 1, "York"),
            ("place", "York", "york", 1, "York"),
            ("entity", "ann lee", "ann lee", 2, "ann lee"),
            ("entity", "Ann-Lee", "ann lee", 1, "ann lee"),
            ("entity", "york", "york", 1, "york"),
        ],
    )


def test_model_usage_counts_repeats_only_for_answered_prompts_and_peaks_per_clock_minute(
    run,
):
    answered_call = (2, "p", at(seconds=60), "m", 200, 5, 1000, "r")
    calls = rows(
        "call_id prompt_sha256 called_at model_name http_status prompt_tokens completion_tokens response",
        (1, "p", at(seconds=59), "m", 429, None, None, None),
        answered_call,
        answered_call,
        (3, "q", at(seconds=119), "m", 200, 7, 999, "r"),
        (4, "p", at(days=1), "n", None, None, None, None),
    )
    assert_same_rows(
        run(reports.model_usage_daily, model_responses=calls),
        [
            (DAY, "m", 3, 1, 1, 1, 0, 12, 1999, 2),
            (DAY + timedelta(days=1), "n", 1, 1, 0, 0, 1, 0, 0, 1),
        ],
    )


def test_label_consistency_breaks_ties_by_latest_response_and_requires_majority_for_stable_entities(
    run,
):
    labels = [
        ("a", ["x", "x", "y", ""]),
        ("b", ["y", ""]),
        ("b", ["y", "x", ""]),
        ("a", []),
    ]
    calls = [
        make_model_call_row("p", reply(topic, entities=names))
        for topic, names in labels
    ]
    ignored_calls = [
        make_model_call_row("p", "not json"),
        *[make_model_call_row("q", reply(), call_id=9)] * 2,
    ]
    assert_same_rows(
        run(reports.model_label_consistency, model_responses=calls + ignored_calls),
        [(calls[0]["prompt_sha256"], 4, 2, "a", 0.5, ["y"])],
    )


def test_source_overlap_uses_article_counts_and_ignores_empty_names(run):
    articles = rows(
        "source entities",
        ("a", ["x", "x", "y"]),
        ("a", ["x", ""]),
        ("B", ["x", "z", None]),
        ("c", [""]),
        ("c", None),
    )
    assert_same_rows(
        run(reports.source_agenda_overlap, warehouse_articles=articles),
        [("B", "a", 1, 1 / 3, 2 / math.sqrt(10))],
    )


def test_publication_lag_rounds_down_and_uses_earliest_record_per_url(run):
    midnight = "2025-02-03T00:00:00Z"
    articles = rows(
        "url date ingest_ts",
        ("a", midnight, at(days=1)),
        ("a", midnight, at(seconds=1800)),
        ("b", "Mon, 03 Feb 2025 03:00:00 +0300", at(seconds=1801)),
        ("c", f"{at(seconds=1).timestamp():.0f}", at(milliseconds=500)),
        ("d", "2025-02-03", at()),
        ("d", midnight, at()),
        ("", midnight, at()),
    )
    assert_same_rows(
        run(reports.publication_lag, warehouse_articles=articles),
        [("source", 3, 1, 1800, 1801)],
    )


def test_backend_agreement_normalizes_counts_by_topic_totals_of_each_backend(run):
    pairs = [
        ("sport", "goal"),
        ("sport", "bank"),
        ("Sport", "goal"),
        ("sport", "goal bank"),
        ("money", ""),
    ]
    assert_same_rows(
        run(
            reports.backend_agreement, warehouse_articles=rows("topic content", *pairs)
        ),
        [
            ("sport", "sport", 2, 2 / 3, 2 / 3),
            ("sport", "money", 1, 1 / 3, 1.0),
            ("other", "sport", 1, 1.0, 1 / 3),
            ("money", "unclassified", 1, 1.0, 1.0),
        ],
    )


def test_article_search_returns_top_twenty_with_ties_broken_by_id_and_counts_empty_articles(
    run,
):
    # 23 articles with 46 tokens in total, so each of the first 21 has exactly the average document length.
    articles = rows("content", *["goal x"] * 21, "bank BANK x y", "")
    assert_same_rows(
        run(reports.article_search, warehouse_articles=articles),
        [
            *((1, n, n, math.log(1 + 2.5 / 21.5)) for n in range(1, 21)),
            (2, 1, 22, math.log(16) * 4.4 / 4.1),
        ],
    )
