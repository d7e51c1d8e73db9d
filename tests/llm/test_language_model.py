import math
import random
from collections import Counter

import numpy as np
import pytest

from newsloom.llm.frequency_filter import FrequencyFilter, Quantizer
from newsloom.llm.language_model import fit_language_model, with_log_probability
from newsloom.llm.word_counts import count_tokens, unigram_scores
from tests.llm.support import (
    assert_rows_preserved,
    documents,
    lowercase_words,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows, collect_sorted_rows

END = ""
RNG = random.Random(1)
TRAINING_TEXTS = [
    *(generate_prose(RNG, 60) for _ in range(40)),
    "two words",
    "a b c a b",
    "w1 w4 w9",
    None,
]


def exact_score(text, order, quantized_counts):
    counts = Counter()
    for tokens in (
        [END, *lowercase_words(training_text), END] for training_text in TRAINING_TEXTS
    ):
        ends = range(2, len(tokens) + 1)
        counts.update(
            tuple(tokens[end - n : end])
            for end in ends
            for n in range(1, min(order, end) + 1)
        )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    tokens, log_probability = [END, *lowercase_words(text), END], 0
    for end in range(2, len(tokens) + 1):
        probability = (quantized_counts[counts[tokens[end - 1],]] + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for ngram in (
            tuple(tokens[end - n : end]) for n in range(2, min(order, end) + 1)
        ):
            context_count = quantized_counts[counts[ngram[:-1]]]
            continuations = 10 * max(context_count, 1) ** 0.7
            probability = (
                quantized_counts[counts[ngram]] + continuations * probability
            ) / (context_count + continuations)
        log_probability += math.log10(probability)
    return log_probability


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 64, 40_000, dtype=np.uint64)
    levels = np.append(
        Quantizer.with_base(2).levels(rng.zipf(1.5, 20_000)), np.zeros(20_000, int)
    )
    estimated_levels = FrequencyFilter.build(keys, levels, bits_per_insert=10).levels(
        keys
    )
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() < 0.025


def test_quantization_error_is_bounded_by_base():
    quantizer = Quantizer.with_base(2)
    counts = np.array([0, 1, 2, 3, 4, 7, 8, 10**15])
    assert quantizer.levels(counts).tolist() == [0, 1, 2, 2, 3, 3, 4, 50]
    assert quantizer.counts(quantizer.levels(counts)) == pytest.approx(counts, rel=0.5)


def test_large_filter_matches_scores_from_exact_quantized_counts(spark):
    model = fit_language_model(
        documents(spark, TRAINING_TEXTS),
        order=3,
        bits_per_insert=4000,
        shard_bytes=9000,
    )
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), ["Score", "digest"]
    )
    quantizer = model.estimator.quantizer
    quantized_counts = quantizer.counts(quantizer.levels(np.arange(10_000)))
    for row in assert_rows_preserved(
        with_log_probability(docs, model), docs, ["score"]
    ):
        assert row["score"] == pytest.approx(
            exact_score(row["text"], 3, quantized_counts), rel=1e-4
        )


def test_shard_routing_matches_broadcast_scoring(spark):
    model = fit_language_model(documents(spark, TRAINING_TEXTS[-4:]), shard_bytes=2)
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), ["Score", "digest"]
    )
    routed_rows = assert_rows_preserved(
        with_log_probability(docs, model, max_broadcast_bytes=0), docs, ["score"]
    )
    expected = collect_sorted_rows(with_log_probability(docs, model), "text", "score")
    assert {(row["text"], row["score"]) for row in routed_rows} == set(expected)


def test_in_domain_held_out_text_scores_higher_than_interleaved_text(spark):
    rng = random.Random(2)
    model = fit_language_model(
        documents(
            spark, [generate_prose(rng, 200, name) for name in ["aa", "bb"] * 100]
        )
    )
    word_lists = [generate_prose(rng, 200, name).split() for name in ("aa", "bb")]
    texts = [
        " ".join(word_lists[0] + word_lists[1]),
        " ".join(word for pair in zip(*word_lists, strict=True) for word in pair),
    ]
    (_, ordered_score), (_, interleaved_score) = collect_sorted_rows(
        with_log_probability(documents(spark, texts), model), "doc_id", "score"
    )
    assert ordered_score > interleaved_score + 20


@pytest.mark.parametrize("common_words", [3, 10_000])
def test_unigram_scores_are_exact_regardless_of_common_word_limit(spark, common_words):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*lowercase_words(text), END]
    )
    rows = [*edge_case_rows(), {"doc_id": 99, "text": TRAINING_TEXTS[0]}]
    expected = [
        (
            row["doc_id"],
            len(tokens := [*lowercase_words(row["text"]), END]),
            sum(token in counts for token in tokens),
            sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
        )
        for row in rows
    ]
    docs = with_conflicting_columns(documents(spark, rows), ["n_known", "rare"])
    scored_df = unigram_scores(
        docs, count_tokens(documents(spark, TRAINING_TEXTS)), common_words
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["some words"])
    model = fit_language_model(empty_df)
    counts = count_tokens(empty_df)
    scored_df = unigram_scores(with_log_probability(docs, model), counts)
    assert collect_sorted_rows(
        scored_df, "score", "n_tokens", "n_known", "base_score"
    ) == [(0.0, 3, 0, 0.0)]
    assert unigram_scores(with_log_probability(empty_df, model), counts).isEmpty()
