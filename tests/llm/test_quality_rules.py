import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from newsloom.llm.quality_rules import (
    METRIC_COLUMNS,
    fit_likelihood_ratios,
    with_quality_verdict,
)
from tests.llm.support import (
    assert_rows_preserved,
    documents,
    generate_junk_text,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support.frames import collect_sorted_rows


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        generate_prose(rng) if i % 5 else generate_junk_text(rng) for i in range(400)
    ]


@pytest.fixture(scope="module")
def ratios(spark, corpus):
    docs = documents(spark, corpus)
    return fit_likelihood_ratios(docs, docs.filter("doc_id % 5 > 0 AND doc_id < 200"))


def test_counts_match_brute_force(spark, ratios):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "#<\t", "\n"], k=length))
        for length in range(100)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(tokens)
        for tokens in (
            unique_words[:49],
            unique_words,
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
        )
    ]
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), *random_texts, *boundary_texts]),
        ["kept", "N_WORDS", "ratios"],
    )
    for row in assert_rows_preserved(
        with_quality_verdict(docs, ratios),
        docs,
        [*METRIC_COLUMNS, "base_failed", "kept"],
    ):
        expected = reference_quality_counts(row["text"])
        assert [row[name] for name in METRIC_COLUMNS[:-1]] == expected
        assert row["base_failed"] == (
            expected[0] < 50 or 2 * expected[-1] > expected[0]
        )
        assert row["kept"] == (not row["base_failed"] and row["log_ratio"] >= -0.15)


def test_log_ratio_matches_smoothed_multinomial_reference(spark):
    def count_ngrams(*texts):
        return Counter(
            ngram for text in texts for ngram in [*words(text), *pairwise(words(text))]
        )

    texts = ["a b a c", "a b", "c c c d", "d", None]
    raw_counts = count_ngrams(*texts)
    target_counts = count_ngrams(*texts[:2])
    scale = target_counts.total() / raw_counts.total()
    fitted_ratios = fit_likelihood_ratios(
        documents(spark, texts), documents(spark, texts[:2]), prior=0.5
    )
    for text, log_ratio in collect_sorted_rows(
        with_quality_verdict(documents(spark, texts), fitted_ratios),
        "text",
        "log_ratio",
    ):
        terms = [
            math.log((target_counts[ngram] + 0.5) / (raw_counts[ngram] * scale + 0.5))
            for ngram in count_ngrams(text).elements()
        ]
        assert log_ratio == pytest.approx(sum(terms) / max(len(terms), 1), abs=1e-6)


def test_rejects_junk_and_keeps_clean_texts_outside_target_sample(
    spark, corpus, ratios
):
    verdicts_df = with_quality_verdict(documents(spark, corpus), ratios)
    assert collect_sorted_rows(verdicts_df.filter("kept"), "doc_id") == [
        (doc_id,) for doc_id in range(400) if doc_id % 5
    ]


def test_plan_tokenizes_once_without_python_udf_shuffle_or_copying_ratios(
    spark, data_root, ratios
):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_executed_plan(with_quality_verdict(docs, ratios).filter("kept"))
    assert plan.count("array_remove(split(") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Join", "AS ratios"))


def test_empty_tables(spark, corpus):
    empty_df = documents(spark, [])
    untrained_ratios = fit_likelihood_ratios(empty_df, empty_df, buckets=8)
    assert collect_sorted_rows(
        with_quality_verdict(documents(spark, corpus[:1]), untrained_ratios),
        "log_ratio",
        "kept",
    ) == [(0, True)]
    assert with_quality_verdict(empty_df, untrained_ratios).isEmpty()
