import random
import re
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from newsloom.llm.chain_crf import ChainCrf
from newsloom.llm.toxicity import fit_from_document_labels, fit_toxicity, with_toxicity
from tests.llm.support import (
    assert_rows_preserved,
    documents,
    labels,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import collect_dicts, collect_sorted_rows

# Made-up insults.
INSULTS = ["grubnik", "slorf", "Dräck", "wazzock"]


def generate_toxic_text(rng):
    words = generate_prose(rng).split(" ")
    for position in rng.sample(range(0, len(words), 2), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    base_text = generate_toxic_text(rng)
    texts = [
        generate_toxic_text(rng) if i % 6 == 0 else generate_prose(rng)
        for i in range(300)
    ]
    near_duplicates = [f"{base_text} {i}" for i in range(30)]
    label_rows = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 300)) for doc_id in range(330)
    ]
    edge_case_labels = [(1, None), (2, 0), (3, 1), (None, 1), (330, 0), (9999, 1)]
    docs = documents(spark, [*texts, *near_duplicates, None])
    return fit_from_document_labels(
        docs, labels(spark, "toxic", label_rows + edge_case_labels)
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    crf = ChainCrf(
        pd.Index(range(4)),
        rng.normal(size=(4, 5)) * 2,
        rng.normal(size=(2, 2)) * 2,
        np.array([-1.0]),
    )
    offsets = np.cumsum([0, 1, 0, 7, 2, 5, 0])
    tokens = rng.integers(0, 6, (2, offsets[-1]))
    expected = []
    for start, end in pairwise(np.unique(offsets)):
        padded = [4, *np.minimum(tokens[0, start:end], 4), 4]
        emissions = (
            crf.bias
            + crf.weights[0, padded[1:-1]]
            + crf.weights[1, padded[:-2]]
            + crf.weights[2, padded[2:]]
        )
        emissions += crf.weights[3, np.minimum(tokens[1, start:end], 4)]
        tag_sequences = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.exp(
            tag_sequences @ emissions
            + crf.transitions[tag_sequences[:, :-1], tag_sequences[:, 1:]].sum(axis=1)
        )
        expected += list(weights @ tag_sequences / weights.sum())
    assert crf.marginals(tokens, offsets) == pytest.approx(expected)


def test_detects_exact_insult_spans_in_held_out_texts_without_false_positives(
    spark, model
):
    rng = random.Random(2)
    text_with_trailing_insults = (
        f"😀 {generate_prose(rng, 20_000)} SLORF, ka grubnik lo dräck mi wazzock"
    )
    texts = [
        *(generate_toxic_text(rng) for _ in range(30)),
        text_with_trailing_insults,
        *(generate_prose(rng) for _ in range(60)),
    ]
    scored_df = with_toxicity(
        documents(spark, [*texts, generate_prose(rng, 20_000)]), model
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    for row in collect_dicts(scored_df):
        expected_spans = [
            match.span()
            for match in re.finditer("|".join(INSULTS), row["text"], re.IGNORECASE)
        ]
        assert [(span["start"], span["end"]) for span in row["spans"]] == expected_spans
        assert row["predicted"] == bool(expected_spans) == (row["score"] >= 0.7)


def test_learns_context_dependent_toxicity_from_labelled_spans(spark):
    rng = random.Random(3)
    toxic_rows = [
        (f"you pig {generate_prose(rng, 10)}", 1, [(4, 7)]) for _ in range(80)
    ]
    clean_rows = [
        (f"{prefix} {generate_prose(rng, 10)}", 0, [])
        for prefix in ("the pig", "you are") * 80
    ]
    edge_cases = [(None, 0, None), ("ka", None, [(5, 1), (None, 2), (7, 99)])]
    schema = "text string, label int, spans array<struct<start int, end int>>"
    training_df = spark.createDataFrame(toxic_rows + clean_rows + edge_cases, schema)
    scored_df = with_toxicity(
        documents(spark, ["you pig ka", "the pig ka"]), fit_toxicity(training_df)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_detects_unseen_insult_variant_by_stem(spark):
    rng = random.Random(4)
    # Synthetic variants of one insult, each occurring only once.
    texts = [
        f"grubnik{i} {generate_prose(rng)}" if i % 6 == 0 else generate_prose(rng)
        for i in range(180)
    ]
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(180)]
    )
    held_out_df = documents(
        spark,
        [
            f"{prefix} {generate_prose(rng)}"
            for prefix in ("Grubnikest", "grubby", "ka")
        ],
    )
    scored_df = with_toxicity(
        held_out_df, fit_from_document_labels(documents(spark, texts), labels_df)
    )
    assert collect_sorted_rows(
        scored_df.select("doc_id", "predicted", "spans.end")
    ) == [(0, 1, [10]), (1, 0, []), (2, 0, [])]


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), ["score", "SPANS"]
    )
    for row in assert_rows_preserved(
        with_toxicity(docs, model), docs, ["score", "predicted", "spans"]
    ):
        assert (0 < row["score"] < 0.2, row["predicted"], row["spans"]) == (True, 0, [])


def test_empty_tables(spark):
    untrained_model = fit_from_document_labels(
        documents(spark, []), labels(spark, "toxic", [])
    )
    assert collect_sorted_rows(
        with_toxicity(documents(spark, ["slorf", None]), untrained_model), "predicted"
    ) == [(0,), (0,)]
    assert with_toxicity(documents(spark, []), untrained_model).isEmpty()
