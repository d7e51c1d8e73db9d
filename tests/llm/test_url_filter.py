"""Tests for URL filtering. All URLs in this module are fictional."""

import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from newsloom.llm.queries import URL_RULES
from newsloom.llm.segmentation import segment
from newsloom.llm.url_filter import (
    Rule,
    fit_url_classifier,
    host_has_word,
    build_page_dictionary,
    with_url_tokens,
    with_verdict,
)
from newsloom.session import spool
from tests.llm.support import assert_rows_preserved, with_conflicting_columns
from tests.support.frames import collect_dicts, collect_sorted_rows

HTML = "<p class='hidden'>Free bonus, lucky spin. City news; school library</p>"
# url, host, path, rule
CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.org/es/", "", "", None),
    ("http://", "", "", None),
    ("http://a.org", "a.org", "", None),
    ("http://org/", "org", "/", "org/"),
    ("http://borg/x", "borg", "/x", None),
    ("http://a.org?x=/es/", "a.org", "", None),
    ("HTTP://WWW.Example.ORG/es/1#top", "www.example.org", "/es/1", "example.org/es/"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/"),
    (
        "http://example.org/en/123?u=http://a.com/de/",
        "example.org",
        "/en/123",
        "example.org/en/1",
    ),
    ("x://É.com/de/a\nb", "É.com", "/de/a\nb", "com/de/"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None),
    ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/"),
    ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/"),
    (f"http://{'news' * 500}.net/", f"{'news' * 500}.net", "/", None),
]


def pages(spark, urls):
    return spark.createDataFrame(
        [(url, url and HTML) for url in urls], "url string, html string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def dictionary(spark):
    return spool(build_page_dictionary(pages(spark, ["a"] * 50 + [None])))


@pytest.fixture(scope="module")
def classifier(spark, dictionary):
    spam_hosts = ["freecasinobonus", "luckyspin-poker", "bonusbets", "spinslots"]
    benign_hosts = ["citynews", "schoollibrary", "freelibrary", "city-school", "news"]
    urls = [
        f"http://{host}.net/{i}" for host in spam_hosts + benign_hosts for i in range(5)
    ]
    return fit_url_classifier(
        with_url_tokens(pages(spark, urls), dictionary), host_has_word()
    )


def test_segmentation_finds_minimum_cost_split(spark):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 99)
        for _ in range(30)
    }
    log_total = math.log(sum(counts.values()) + 1)

    def compute_cost(words):
        return sum(
            log_total - math.log(counts.get(word, 10 ** -len(word))) for word in words
        )

    names = ["".join(rng.choices("aabbccd", k=rng.randint(1, 9))) for _ in range(60)]
    names_df = spark.createDataFrame(
        [(name,) for name in [*names, "", None]], "name string"
    )
    segmented_rows = collect_sorted_rows(
        segment(
            names_df, spark.createDataFrame(counts.items(), "word string, count long")
        )
    )
    assert [name for name, _ in segmented_rows] == sorted(set(names))
    for name, words in segmented_rows:
        boundary_sets = (
            boundaries
            for size in range(len(name))
            for boundaries in combinations(range(1, len(name)), size)
        )
        splits = (
            [name[start:end] for start, end in pairwise((0, *boundaries, len(name)))]
            for boundaries in boundary_sets
        )
        assert "".join(words) == name
        assert compute_cost(words) == pytest.approx(min(map(compute_cost, splits)))


def test_unseen_hosts_are_classified_by_tokens_cooccurring_with_seed_words(
    spark, dictionary, classifier
):
    tokenized_df = with_url_tokens(
        pages(spark, ["http://luckybonus.net/spin7", "http://schoolnews.net"]),
        dictionary,
    )
    assert collect_sorted_rows(
        with_verdict(spool(tokenized_df), [], classifier), "tokens", "rule", "verdict"
    ) == [
        (["host:lucky", "host:bonus", "host:net", "path:spin"], None, "block"),
        (["host:school", "host:news", "host:net"], None, "allow"),
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(
    spark, dictionary, classifier
):
    pages_df = with_conflicting_columns(
        pages(spark, [case[0] for case in CASES]), ["host", "verdict", "shape", "names"]
    )
    verdicts_df = with_verdict(
        spool(with_url_tokens(pages_df, dictionary)), URL_RULES, classifier
    )
    rows = assert_rows_preserved(
        verdicts_df,
        pages_df,
        ["host", "path", "tokens", "rule", "verdict", "block_probability"],
    )
    assert {(row["url"], row["host"], row["path"], row["rule"]) for row in rows} == set(
        CASES
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(
        row["verdict"] == verdict_by_rule.get(row["rule"], "allow") for row in rows
    )


def test_naive_bayes_matches_hand_computed_probability_and_block_rule_wins_tie(spark):
    rows = [
        ("a.b", "/c", ["x", "x", "y"], True),
        ("", "", ["y"], False),
        ("", "", ["y"], False),
        ("", "", ["z"], None),
    ]
    tokenized_df = spark.createDataFrame(
        rows, "host string, path string, tokens array<string>, bad boolean"
    )
    rules = [Rule("allow", "a.b", ""), Rule("block", "b", "/c")]
    verdicts_df = with_verdict(
        tokenized_df, rules, fit_url_classifier(tokenized_df, F.col("bad"), smoothing=1)
    )
    (row,) = collect_dicts(verdicts_df.filter("bad"))
    odds = 2 / 3 * (3 / 5 / (1 / 4)) ** 2 * (2 / 5 / (3 / 4))
    assert (row["rule"], row["verdict"], row["block_probability"]) == (
        "b/c",
        "block",
        pytest.approx(odds / (1 + odds)),
    )


def test_empty_table(spark):
    tokenized_df = spool(
        with_url_tokens(pages(spark, []), build_page_dictionary(pages(spark, [])))
    )
    assert with_verdict(
        tokenized_df, URL_RULES, fit_url_classifier(tokenized_df, host_has_word())
    ).isEmpty()
