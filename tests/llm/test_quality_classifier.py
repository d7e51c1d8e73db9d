import random

import numpy as np
import pytest

from newsloom.llm.boosting import BoostingParams, sigmoid
from newsloom.llm.quality_classifier import (
    STATISTICS,
    fit_quality_classifier,
    with_quality_score,
    with_statistics,
)
from newsloom.llm.samples import sample_labelled_docs
from tests.llm.support import (
    assert_rows_preserved,
    documents,
    generate_junk_text,
    labels,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import collect_dicts, collect_sorted_rows


def texts(seed, count):
    rng = random.Random(seed)
    return [
        generate_prose(rng, rng.randint(20, 300)) if i % 4 else generate_junk_text(rng)
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def forest(spark):
    labels_df = labels(
        spark, "quality", [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    )
    return fit_quality_classifier(
        documents(spark, texts(1, 300)), labels_df, max_examples=200
    )


def test_boosting_learns_feature_interaction_and_vectorized_scores_match_tree_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)).astype(int)
    model = BoostingParams().fit(features[:2000], targets[:2000])
    scores = model.probabilities(features[2000:])
    assert ((scores > 0.5) == targets[2000:]).mean() > 0.97

    def predict_tree(tree, row, node=0):
        if node >= 15:
            return model.leaves[tree, node - 15]
        return predict_tree(
            tree,
            row,
            2 * node
            + 1
            + int(row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    margins = [
        model.bias + sum(predict_tree(tree, row) for tree in range(60))
        for row in features[2000:2020]
    ]
    assert scores[:20] == pytest.approx(sigmoid(np.array(margins)))


def test_text_statistics_match_hand_computed_values(spark):
    null_text_row, row = collect_dicts(
        with_statistics(documents(spark, [None, "Go go go, 12$\nab\nab"])).orderBy(
            "doc_id"
        )
    )
    char_fractions = [count / 19 for count in (9, 1, 2, 1, 1, 5)]
    expected = [
        19,
        6,
        *char_fractions,
        14 / 6,
        3,
        1,
        5 / 6,
        1 / 6,
        5 / 6,
        2 / 6,
        1 / 6,
        1,
        2,
        2 / 3,
    ]
    assert [row[name] for name in STATISTICS] == pytest.approx(expected)
    assert not any(null_text_row[name] for name in STATISTICS)


def test_held_out_junk_is_rejected_in_one_pass(spark, forest):
    accepted_df = with_quality_score(documents(spark, texts(2, 100)), forest).filter(
        "predicted = 1"
    )
    assert collect_sorted_rows(accepted_df, "doc_id") == [
        (doc_id,) for doc_id in range(100) if doc_id % 4
    ]
    assert (
        get_executed_plan(accepted_df).count("ArrowEvalPython"),
        get_executed_plan(accepted_df).count("Exchange"),
    ) == (1, 0)


def test_edge_case_rows_are_scored(spark, forest):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), ["score", "Predicted"]
    )
    for row in assert_rows_preserved(
        with_quality_score(docs, forest), docs, ["score", "predicted"]
    ):
        assert 0 < row["score"] < 1
        assert row["predicted"] == (row["score"] >= 0.3)


def test_sample_respects_limit_and_excludes_invalid_or_unmatched_labels(spark):
    docs = documents(spark, [*"abcdef", {"doc_id": 4, "text": "a"}, {"doc_id": None}])
    invalid_labels = [(1, 0), (1, 1), (2, None), (3, 7), (9, 1), (None, 1)]
    labels_df = labels(
        spark, "quality", [(0, 1), (0, 1), (4, 0), (5, 1), *invalid_labels]
    )
    assert collect_sorted_rows(
        sample_labelled_docs(docs, labels_df, "quality", 10)
    ) == [(0, "a", 1), (4, "a", 0), (5, "f", 1)]
    assert sample_labelled_docs(docs, labels_df, "quality", 2).count() == 2


def test_empty_tables(spark):
    untrained_model = fit_quality_classifier(
        documents(spark, []), labels(spark, "quality", [])
    )
    assert collect_sorted_rows(
        with_quality_score(documents(spark, ["a"]), untrained_model),
        "score",
        "predicted",
    ) == [(0.5, 1)]
    assert with_quality_score(documents(spark, []), untrained_model).isEmpty()
